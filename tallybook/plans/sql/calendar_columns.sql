SELECT ledger_id, posting_no, posting_date, posting_year, month(posting_date)::INTEGER AS posting_month, year_month
FROM $described_postings
