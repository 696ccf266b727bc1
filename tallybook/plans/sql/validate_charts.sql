WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, subject_code) AS same_id FROM $chart_members
), counts AS (
    SELECT file_id, count(subject_code)::INTEGER AS account_count,
           (count(member_no) - count(subject_code))::INTEGER AS skipped_members,
           (count(DISTINCT subject_code) FILTER (same_id > 1))::INTEGER AS repeated_ids
    FROM $readable_json f LEFT JOIN members USING (file_id)
    WHERE shape = 'flat'
    GROUP BY ALL
)
SELECT file_id, ledger_id,
       CASE WHEN json_text IS NULL THEN 'missing' WHEN account_count IS NULL THEN 'unreadable'
            WHEN account_count = 0 THEN 'empty' WHEN skipped_members + repeated_ids > 0 THEN 'faulty'
            ELSE 'ok' END AS status,
       account_count, skipped_members, repeated_ids, file_id = max(file_id) OVER (PARTITION BY ledger_id) AS is_newest
FROM chart_files LEFT JOIN counts USING (file_id)
