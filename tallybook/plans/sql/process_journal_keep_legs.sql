WITH padded AS (
    SELECT line_id, ledger_id, coalesce(given_no, try_cast(
               strftime(posting_date, '%Y%m%d') || right(remarks, 2) || if(amount >= 0, '1', '0') AS BIGINT
           )) AS posting_no,
           posting_date, subject_code, amount, remarks
    FROM $numbered_lines
)
SELECT p.*, a.subject, count(*) OVER repeats AS copies
FROM padded p LEFT JOIN $account_lookup a USING (ledger_id, subject_code)
WINDOW repeats AS (PARTITION BY ledger_id, posting_no, subject_code, amount, remarks)
QUALIFY line_id = min(line_id) OVER repeats
