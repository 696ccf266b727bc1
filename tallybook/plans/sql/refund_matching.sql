WITH expenses AS (SELECT * FROM $described_postings WHERE digit = '5')
SELECT r.ledger_id, r.posting_no, -r.amount AS refund, p.posting_no AS purchase_no, p.amount AS purchase_amount,
       (r.posting_date - p.posting_date)::INTEGER AS days_later
FROM (SELECT * FROM expenses WHERE amount < 0) r
LEFT JOIN expenses p ON p.ledger_id = r.ledger_id AND p.subject_code = r.subject_code AND p.payee = r.payee
                    AND p.amount >= -r.amount AND p.posting_date BETWEEN r.posting_date - 60 AND r.posting_date
QUALIFY row_number() OVER (PARTITION BY r.ledger_id, r.posting_no
                           ORDER BY p.amount = -r.amount DESC, p.posting_date DESC, p.posting_no DESC) = 1
