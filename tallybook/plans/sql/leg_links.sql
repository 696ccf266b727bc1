-- Every credit with every debit of its entry, and the part of the credit that the debit receives.
SELECT c.ledger_id, c.posting_no // 10 AS entry_no, c.subject_code AS from_code, d.subject_code AS to_code,
       d.posting_date,
       -c.amount::DOUBLE * d.amount / sum(d.amount) OVER (PARTITION BY c.ledger_id, c.posting_no) AS sent
FROM postings c JOIN postings d ON d.ledger_id = c.ledger_id AND d.posting_no // 10 = c.posting_no // 10
WHERE c.amount < 0 AND d.amount > 0
