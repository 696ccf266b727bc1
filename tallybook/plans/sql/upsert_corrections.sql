SELECT c.ledger_id, c.posting_no, c.posting_date, c.subject_code, c.amount, c.remarks, c.line_id,
       CASE WHEN p.posting_no IS NULL THEN 'inserted'
            WHEN p.posting_date = c.posting_date AND p.subject_code = c.subject_code AND p.amount = c.amount
                 AND p.remarks IS NOT DISTINCT FROM c.remarks THEN 'unchanged'
            ELSE 'updated' END AS action,
       p.amount AS old_amount, p.subject_code AS old_code
FROM $numbered_lines c LEFT JOIN postings p ON p.ledger_id = c.ledger_id AND p.posting_no = c.posting_no
WHERE c.given_no IS NOT NULL
QUALIFY c.line_id = max(c.line_id) OVER (PARTITION BY c.ledger_id, c.posting_no)
