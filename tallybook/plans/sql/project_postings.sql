SELECT ledger_id, year_month, subject_code, amount FROM $described_postings
