WITH valid AS (
    SELECT file_id, count(*) AS n, sum(amount) AS total, min(posting_date) AS first_date, max(posting_date) AS last_date
    FROM $numbered_rows WHERE origin = 'uploaded' GROUP BY ALL
), invalid AS (
    SELECT file_id, count(*) AS n FROM $judged_lines WHERE origin = 'uploaded' AND len(failed) > 0 GROUP BY ALL
)
SELECT file_id, ledger_id, coalesce(valid.n, 0) AS valid_records, coalesce(invalid.n, 0) AS invalid_records,
       coalesce(total, 0)::BIGINT AS valid_sum, first_date, last_date,
       if(valid.n IS NULL, if(invalid.n IS NULL, 'empty', 'rejected'),
                           if(invalid.n IS NULL, 'clean', 'partial')) AS status
FROM journal_files LEFT JOIN valid USING (file_id) LEFT JOIN invalid USING (file_id)
