WITH totals AS $monthly_totals
SELECT ledger_id, year_month, subject_code, coalesce(amount, 0) AS movement
FROM (SELECT DISTINCT ledger_id, year_month FROM totals) months
JOIN (SELECT DISTINCT ledger_id, subject_code FROM totals) codes USING (ledger_id)
LEFT JOIN totals USING (ledger_id, year_month, subject_code)
