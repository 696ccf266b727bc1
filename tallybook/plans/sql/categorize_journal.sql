SELECT line_id, ledger_id, subject_code, coalesce(category, '') AS category, coalesce(c.subject, '') AS subject
FROM journal_lines LEFT JOIN $ledger_categories c USING (ledger_id, subject_code)
