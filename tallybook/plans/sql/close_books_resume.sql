WITH postings AS MATERIALIZED $processed_uploads
SELECT * EXCLUDE (row_no) REPLACE (nullif(remarks, '') AS remarks, nullif(subject, '') AS subject)
FROM $month_end_close
