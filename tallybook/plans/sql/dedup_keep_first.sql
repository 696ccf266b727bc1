SELECT ledger_id, posting_no, posting_date, subject_code, amount, remarks, line_id
FROM $numbered_lines
QUALIFY row_number() OVER (PARTITION BY ledger_id, posting_no ORDER BY line_id) = 1
