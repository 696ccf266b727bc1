SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY posting_no) AS row_no FROM postings
