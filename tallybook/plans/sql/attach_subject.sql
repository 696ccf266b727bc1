SELECT line_id, ledger_id, subject_code, subject
FROM journal_lines LEFT JOIN $account_lookup a USING (ledger_id, subject_code)
