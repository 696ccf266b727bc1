SELECT ledger_id, posting_no, posting_date, subject_code, amount, remarks, subject, line_id
FROM $dedup_keep_first l LEFT JOIN $account_lookup a USING (ledger_id, subject_code)
