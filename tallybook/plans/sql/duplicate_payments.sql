SELECT ledger_id, posting_no, lag(posting_no) OVER w AS earlier_posting_no, payee, subject_code, amount,
       (posting_date - lag(posting_date) OVER w)::INTEGER AS days_apart
FROM $described_postings
WHERE payee IS NOT NULL AND amount > 0 AND digit = '5'
WINDOW w AS (PARTITION BY ledger_id, payee, subject_code, amount ORDER BY posting_date, posting_no)
QUALIFY days_apart <= 3 AND lag(entry_no) OVER w <> entry_no
