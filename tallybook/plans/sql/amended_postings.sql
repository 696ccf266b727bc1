-- The books after the corrections, and then after the lines whose numbers they still lack.
WITH corrected AS (
    SELECT * EXCLUDE (subject) FROM postings ANTI JOIN $upsert_corrections c USING (ledger_id, posting_no)
    UNION ALL
    SELECT ledger_id, posting_no, posting_date, subject_code, amount, remarks FROM $upsert_corrections
)
SELECT * FROM corrected
UNION ALL
SELECT * EXCLUDE (line_id) FROM $dedup_keep_first l ANTI JOIN corrected USING (ledger_id, posting_no)
