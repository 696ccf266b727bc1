WITH summed AS (
    SELECT *, sum(amount) OVER (PARTITION BY ledger_id, entry_no ORDER BY line_id) AS so_far FROM $numbered_lines
), marked AS (
    SELECT *, coalesce(line_id > max(if(so_far = 0, line_id, NULL))
                                 OVER (PARTITION BY ledger_id, entry_no), true) AS is_after
    FROM summed
)
SELECT ledger_id, entry_no, sum(amount)::BIGINT AS imbalance, count(*) AS line_count,
       min(line_id) FILTER (is_after) AS opened_line_id, arg_min(entered_at, line_id) FILTER (is_after) AS opened_at
FROM marked
GROUP BY ledger_id, entry_no
HAVING sum(amount) <> 0
