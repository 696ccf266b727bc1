WITH uploads AS (
    SELECT file_id, ledger_id, uploaded_at, row_number() OVER w AS upload_no, lead(uploaded_at) OVER w AS next_at
    FROM $readable_json
    WHERE shape = 'flat'
    WINDOW w AS (PARTITION BY ledger_id ORDER BY file_id)
), runs AS (
    SELECT *, upload_no - row_number() OVER (PARTITION BY ledger_id, subject_code, subject ORDER BY file_id) AS run
    FROM uploads JOIN $chart_names n USING (file_id)
)
SELECT ledger_id, subject_code,
       row_number() OVER (PARTITION BY ledger_id, subject_code ORDER BY min(file_id))::INTEGER AS version_no,
       subject, min(file_id) AS first_file_id, first(uploaded_at ORDER BY file_id) AS valid_from,
       last(next_at ORDER BY file_id) AS valid_to
FROM runs
GROUP BY ledger_id, subject_code, subject, run
