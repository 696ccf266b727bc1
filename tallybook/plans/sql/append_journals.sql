SELECT 'booked' AS origin, *, NULL::BIGINT AS line_id, NULL::BIGINT AS file_id FROM postings
UNION ALL
SELECT 'typed', ledger_id, given_no, posting_date, subject_code, amount, remarks, NULL, line_id, NULL
FROM $numbered_lines
UNION ALL
SELECT 'uploaded', ledger_id, given_no, posting_date, subject_code, amount, remarks, NULL, NULL, file_id
FROM $journal_scan
