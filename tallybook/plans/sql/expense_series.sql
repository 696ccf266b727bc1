-- Each expense account's spending in every month from its first to its ledger's last, numbered from 0.
WITH totals AS (SELECT * FROM $monthly_totals WHERE subject_code LIKE '5%')
SELECT ledger_id, subject_code, year_month, coalesce(amount, 0) AS spent,
       row_number() OVER (PARTITION BY ledger_id, subject_code ORDER BY year_month) - 1 AS x
FROM (SELECT ledger_id, subject_code, min(year_month) AS opened FROM totals GROUP BY ALL) accounts
JOIN $ledger_months m USING (ledger_id)
LEFT JOIN totals USING (ledger_id, subject_code, year_month)
WHERE year_month >= opened
