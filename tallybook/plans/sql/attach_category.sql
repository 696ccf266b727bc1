SELECT ledger_id, posting_no, subject_code, coalesce(category, '') AS category, coalesce(c.subject, '') AS subject
FROM postings LEFT JOIN $ledger_categories c USING (ledger_id, subject_code)
