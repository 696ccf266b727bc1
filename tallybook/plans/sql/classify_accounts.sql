SELECT ledger_id, subject_code,
       CASE left(subject_code, 1) WHEN '1' THEN 'asset' WHEN '2' THEN 'liability' WHEN '3' THEN 'equity'
            WHEN '4' THEN 'income' WHEN '5' THEN 'expense' WHEN '6' THEN 'profit_and_loss'
            ELSE 'other' END AS account_class,
       CASE left(subject_code, 3) WHEN '100' THEN 'asset' WHEN '200' THEN 'liability' WHEN '400' THEN 'income'
            WHEN '500' THEN 'expense' END AS narrow_class,
       left(subject_code, 1) IN ('1', '2') AS carried, count(*) AS posting_count, sum(amount)::BIGINT AS balance
FROM postings
GROUP BY ALL
