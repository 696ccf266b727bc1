WITH p AS $described_postings
SELECT ledger_id, subject_code, '2024-06' AS year_month,
       sum(if(p.year_month = '2024-06', amount, 0))::BIGINT AS movement,
       count(*) FILTER (p.year_month = '2024-06') AS posting_count,
       sum(if(p.year_month <= '2024-06', amount, 0))::BIGINT AS balance
FROM p
WHERE ledger_id IN (SELECT ledger_id FROM p WHERE year_month = '2024-06')
GROUP BY ledger_id, subject_code
