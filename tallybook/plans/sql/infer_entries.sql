WITH usable AS (
    SELECT line_id, ledger_id, try_cast(entry_date AS DATE) AS posting_date,
           try_cast(split_part(amount, '.', 1) AS BIGINT) AS amount
    FROM $judged_lines
    WHERE origin = 'typed' AND NOT list_has_any(failed, ['bad_date', 'bad_amount'])
), marked AS (
    SELECT *, (sum(amount) OVER (PARTITION BY ledger_id, posting_date ORDER BY line_id) = 0)::INTEGER AS ends
    FROM usable
), grouped AS (
    SELECT *, (1 + sum(ends) OVER (PARTITION BY ledger_id, posting_date ORDER BY line_id) - ends)::INTEGER AS group_no
    FROM marked
)
SELECT ledger_id, posting_date, group_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(*) AS line_count, sum(amount)::BIGINT AS imbalance
FROM grouped
GROUP BY ALL
