SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY posting_no, line_id) AS row_no
FROM (
    SELECT line_id, ledger_id, coalesce(given_no, try_cast(
        replace(entry_date, '-', '') || if(amount >= 0, '1', '0') || right(remarks, 2) AS BIGINT)) AS posting_no
    FROM $numbered_lines
)
