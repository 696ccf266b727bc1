-- Each carried account's movement in, and balance after, every month, dated the first of the next.
SELECT ledger_id, ((year_month || '-01')::DATE + INTERVAL 1 MONTH)::DATE AS posting_date, subject_code, movement,
       (sum(movement) OVER (PARTITION BY ledger_id, subject_code ORDER BY year_month))::BIGINT AS balance
FROM $month_account_grid
WHERE left(subject_code, 1) IN ('1', '2')
