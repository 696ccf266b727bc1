SELECT * EXCLUDE (line_id),
       year(posting_date)::INTEGER AS posting_year, month(posting_date)::INTEGER AS posting_month,
       strftime(posting_date, '%Y-%m') AS year_month,
       row_number() OVER (PARTITION BY ledger_id ORDER BY posting_no) AS row_no
FROM $stream_process_journal
