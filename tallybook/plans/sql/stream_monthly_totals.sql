SELECT ledger_id, strftime(posting_date, '%Y-%m') AS year_month, subject_code, sum(amount)::BIGINT AS amount,
       count(*) AS line_count, max(entered_at) AS last_entered_at
FROM $numbered_lines
GROUP BY ALL
