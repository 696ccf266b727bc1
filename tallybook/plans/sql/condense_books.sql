SELECT *, NULL::BIGINT AS replaced FROM postings WHERE posting_date >= DATE '2024-01-01'
UNION ALL BY NAME
SELECT ledger_id, subject_code, DATE '2023-12-31' AS posting_date, sum(amount)::BIGINT AS amount, count(*) AS replaced
FROM postings p
WHERE p.posting_date < DATE '2024-01-01'
GROUP BY ledger_id, subject_code
