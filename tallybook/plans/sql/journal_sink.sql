SELECT ledger_id, year_month, count(*) AS row_count, sum(amount)::BIGINT AS amount
FROM $described_postings
GROUP BY ALL
