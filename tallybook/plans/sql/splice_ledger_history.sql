WITH kept AS (
    SELECT ledger_id, strftime(posting_date, '%Y-%m') AS year_month, subject_code, amount, origin
    FROM (SELECT *, 'booked' AS origin FROM postings UNION ALL BY NAME SELECT * FROM $numbered_rows)
    QUALIFY row_number() OVER (
        PARTITION BY ledger_id, posting_no
        ORDER BY list_position(['booked', 'typed', 'uploaded'], origin), line_id, file_id, record_no) = 1
), newest_rows AS (
    SELECT shape, file_id, row_no
    FROM $saved_rows r ANTI JOIN kept USING (ledger_id, year_month)
    WHERE shape = 'pivot'
    QUALIFY row_number() OVER (PARTITION BY ledger_id, year_month ORDER BY file_id DESC, row_no) = 1
), counted AS (
    SELECT * FROM kept
    UNION ALL
    SELECT ledger_id, year_month, column_name, amount, 'saved'
    FROM $saved_cells c JOIN newest_rows USING (shape, file_id, row_no)
    WHERE regexp_full_match(column_name, '[0-9]{3}') AND amount <> 0
)
SELECT ledger_id, year_month, subject_code, sum(amount)::BIGINT AS movement,
       (sum(sum(amount)) OVER (PARTITION BY ledger_id, subject_code ORDER BY year_month))::BIGINT AS balance,
       string_agg(DISTINCT origin, ',' ORDER BY origin) AS sources
FROM counted
GROUP BY ledger_id, year_month, subject_code
