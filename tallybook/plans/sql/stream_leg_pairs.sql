WITH legs AS $numbered_lines
SELECT c.line_id AS credit_line_id, d.line_id AS debit_line_id, ledger_id, entry_no, c.subject_code AS from_code,
       d.subject_code AS to_code, c.amount AS credit_amount, d.amount AS debit_amount
FROM legs c JOIN legs d USING (ledger_id, entry_no)
WHERE c.amount < 0 AND d.amount > 0 AND abs(epoch_us(c.entered_at) - epoch_us(d.entered_at)) <= 3600000000
