-- Two full closes, of the books as they were and as amended, compared row by row.
WITH amended AS MATERIALIZED $amended_postings,
earlier AS (
    SELECT ledger_id, posting_no, struct_pack(posting_date, subject_code, amount, remarks, is_carryover) AS was
    FROM $month_end_close
), later AS (
    WITH postings AS (SELECT * FROM amended)
    SELECT ledger_id, posting_no, struct_pack(posting_date, subject_code, amount, remarks, is_carryover) AS becomes
    FROM $month_end_close
)
SELECT ledger_id, posting_no,
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       unnest(coalesce(becomes, was)), was.amount AS old_amount
FROM earlier FULL JOIN later USING (ledger_id, posting_no)
WHERE was IS DISTINCT FROM becomes
