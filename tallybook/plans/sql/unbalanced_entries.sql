SELECT ledger_id, entry_no, count(*) AS line_count, sum(greatest(amount, 0))::BIGINT AS debits,
       sum(greatest(-amount, 0))::BIGINT AS credits, sum(amount)::BIGINT AS imbalance, min(line_id) AS first_line_id
FROM $numbered_lines
GROUP BY ledger_id, entry_no
HAVING sum(amount) <> 0
