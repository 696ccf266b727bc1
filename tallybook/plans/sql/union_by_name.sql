SELECT * FROM postings
UNION ALL BY NAME
SELECT line_id, ledger_id, posting_no, posting_date, subject_code, amount, remarks FROM $numbered_lines
