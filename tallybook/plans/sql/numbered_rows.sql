-- The valid typed lines and uploaded records, parsed and numbered.
SELECT *, posting_no // 10 AS entry_no
FROM (
    SELECT *, coalesce(given_no, try_cast(
        replace(entry_date, '-', '') || right(remarks, 2) || if(amount >= 0, '1', '0') AS BIGINT)) AS posting_no
    FROM (
        SELECT * REPLACE (try_cast(split_part(given_no, '.', 1) AS BIGINT) AS given_no,
                          try_cast(split_part(amount, '.', 1) AS BIGINT) AS amount),
               try_cast(entry_date AS DATE) AS posting_date
        FROM $judged_lines
        WHERE len(failed) = 0
    )
)
