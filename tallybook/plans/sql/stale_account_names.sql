WITH in_force AS (
    SELECT p.ledger_id, posting_no, subject_code, subject AS old_subject, max(f.file_id) AS file_id
    FROM postings p
    LEFT JOIN $readable_json f
           ON f.ledger_id = p.ledger_id AND make_timestamp(epoch_us(f.uploaded_at))::DATE <= p.posting_date
    GROUP BY ALL
)
SELECT ledger_id, posting_no, subject_code, old_subject, subject AS new_subject, file_id
FROM in_force LEFT JOIN $chart_names n USING (file_id, subject_code)
WHERE old_subject IS DISTINCT FROM subject
