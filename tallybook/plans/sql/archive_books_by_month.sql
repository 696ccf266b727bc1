SELECT year_month, count(*) AS posting_count, count(DISTINCT ledger_id) AS ledger_count,
       sum(greatest(amount, 0))::BIGINT AS debits, sum(greatest(-amount, 0))::BIGINT AS credits,
       sum(coalesce(length(remarks), 0))::BIGINT AS remark_chars
FROM $described_postings
GROUP BY ALL
