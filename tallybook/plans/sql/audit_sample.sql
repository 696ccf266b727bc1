SELECT *, (running_total + 150000) // 250000 - (running_total - amount + 150000) // 250000 AS hits
FROM (
    SELECT ledger_id, posting_no, amount, (sum(amount) OVER (ORDER BY ledger_id, posting_no))::BIGINT AS running_total
    FROM postings
    WHERE amount > 0 AND subject_code LIKE '5%'
)
WHERE hits > 0
