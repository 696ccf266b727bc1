SELECT shape, file_id, row_no, n::INTEGER AS column_no, ledger_id, year_month, header[n + 1] AS column_name,
       CASE WHEN regexp_full_match(fields[n + 1], '-?[0-9]{1,15}(\.0)?')
            THEN split_part(fields[n + 1], '.', 1)::BIGINT END AS amount
FROM (SELECT *, unnest(range(1, len(header))) AS n FROM $saved_rows)
