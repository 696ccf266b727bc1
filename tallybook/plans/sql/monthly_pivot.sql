SELECT ledger_id, 0 AS line_no, 'YearMonth,' || string_agg(DISTINCT subject_code, ',' ORDER BY subject_code) AS csv_line
FROM postings
GROUP BY ledger_id
UNION ALL
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY year_month)::INTEGER,
       year_month || ',' || string_agg(movement::VARCHAR, ',' ORDER BY subject_code)
FROM $month_account_grid
GROUP BY ledger_id, year_month
