SELECT ledger_id, posting_no, posting_date, subject_code, amount, remarks, subject
FROM $numbered_rows r LEFT JOIN $account_lookup a USING (ledger_id, subject_code)
WHERE origin = 'uploaded'
QUALIFY row_number() OVER (PARTITION BY ledger_id, posting_no ORDER BY r.file_id, record_no) = 1
