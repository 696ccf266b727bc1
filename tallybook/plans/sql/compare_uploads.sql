WITH held AS (
    SELECT file_id, ledger_id, entry_date, given_no, subject_code, amount, remarks, count(*) AS copies
    FROM $journal_scan_text GROUP BY ALL
), sizes AS (
    SELECT file_id, f.ledger_id, coalesce(sum(copies), 0)::BIGINT AS record_count
    FROM journal_files f LEFT JOIN held USING (file_id) GROUP BY ALL
), closest AS (
    SELECT a.file_id, b.file_id AS earlier_file_id, sum(least(a.copies, b.copies))::BIGINT AS shared
    FROM held a JOIN held b USING (ledger_id, entry_date, given_no, subject_code, amount, remarks)
    WHERE b.file_id < a.file_id
    GROUP BY a.file_id, b.file_id
    QUALIFY row_number() OVER (PARTITION BY a.file_id ORDER BY shared DESC, b.file_id DESC) = 1
)
SELECT own.*, earlier_file_id, own.record_count - coalesce(shared, 0) AS added,
       coalesce(earlier.record_count - shared, 0) AS dropped,
       CASE WHEN own.record_count = 0 THEN 'empty' WHEN earlier_file_id IS NULL THEN 'new'
            WHEN added = 0 AND dropped = 0 THEN 'resent' WHEN dropped = 0 THEN 'extended' ELSE 'revised' END AS status
FROM sizes own LEFT JOIN closest USING (file_id) LEFT JOIN sizes earlier ON earlier.file_id = earlier_file_id
