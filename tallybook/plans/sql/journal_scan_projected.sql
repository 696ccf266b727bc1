SELECT file_id, strftime(posting_date, '%Y-%m') AS year_month, subject_code, ledger_id,
       count(*) AS record_count, coalesce(sum(amount), 0)::BIGINT AS amount
FROM $journal_scan
WHERE posting_date IS NOT NULL AND subject_code IS NOT NULL
GROUP BY ALL
