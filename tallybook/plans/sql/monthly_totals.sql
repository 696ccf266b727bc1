SELECT ledger_id, year_month, subject_code, sum(amount)::BIGINT AS amount FROM $described_postings GROUP BY ALL
