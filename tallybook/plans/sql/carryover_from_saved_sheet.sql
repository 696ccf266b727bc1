SELECT file_id, row_no, column_no, ledger_id,
       (try_cast(year_month || '-01' AS DATE) + INTERVAL 1 MONTH)::DATE AS posting_date, column_name AS subject_code,
       first_value(amount) OVER (PARTITION BY file_id, column_no, year_month ORDER BY row_no) AS amount,
       'Carryover 99' AS remarks
FROM $summary_scan
WHERE left(column_name, 1) IN ('1', '2')
