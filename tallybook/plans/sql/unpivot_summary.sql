SELECT file_id, row_no, column_no, ledger_id, year_month, column_name AS subject_code, amount
FROM $summary_scan
WHERE column_name NOT IN ('TotalAssets', 'TotalLiabilities', 'TotalIncome', 'TotalExpenses', 'NetIncome', 'TotalEquity')
