-- The month rows of saved pivots and sheets, as lists of fields beside the list of headers.
SELECT shape, file_id, ledger_id, row_no::INTEGER AS row_no, fields[1] AS year_month, header, fields
FROM (
    SELECT *, string_split(lines[1], ',') AS header, string_split(lines[row_no + 1], ',') AS fields
    FROM (
        SELECT shape, file_id, ledger_id, lines, unnest(range(1, len(lines))) AS row_no
        FROM (
            SELECT *, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines
            FROM (SELECT 'pivot' AS shape, * FROM pivot_files UNION ALL SELECT 'sheet', * FROM sheet_files)
        )
    )
)
WHERE regexp_full_match(fields[1], '[0-9]{4}-(0[1-9]|1[0-2])')
