SELECT CASE grouping(ledger_id, category, subject_code)
            WHEN 0 THEN 'account' WHEN 1 THEN 'category' WHEN 3 THEN 'ledger' ELSE 'all' END AS level,
       posting_year, ledger_id, category, subject_code, sum(amount)::BIGINT AS amount, count(*) AS posting_count
FROM (SELECT posting_year, ledger_id, coalesce(category, '') AS category, subject_code, amount
      FROM $described_postings p LEFT JOIN $ledger_categories c USING (ledger_id, subject_code)
      WHERE digit = '5')
GROUP BY posting_year, ROLLUP (ledger_id, category, subject_code)
