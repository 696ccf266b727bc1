SELECT ledger_id, posting_year,
       row_number() OVER (PARTITION BY ledger_id, posting_year ORDER BY spent DESC, payee)::INTEGER AS place,
       payee, spent, posting_count, spent / sum(spent) OVER (PARTITION BY ledger_id, posting_year) AS share
FROM (SELECT ledger_id, posting_year, payee, sum(amount)::BIGINT AS spent, count(*) AS posting_count
      FROM $described_postings WHERE payee IS NOT NULL AND digit = '5' GROUP BY ALL)
WHERE spent > 0
QUALIFY place <= 5
