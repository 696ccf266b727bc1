SELECT line_id, ledger_id, posting_no, entry_no, given_no IS NOT NULL AS supplied, posting_date,
       year(posting_date)::INTEGER AS posting_year, month(posting_date)::INTEGER AS posting_month,
       strftime(posting_date, '%Y-%m') AS year_month
FROM $numbered_lines
