SELECT ledger_id, posting_no, posting_date, nullif(subject_code, '') AS subject_code, amount,
       nullif(remarks, '') AS remarks, nullif(subject, '') AS subject
FROM postings
