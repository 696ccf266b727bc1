WITH records AS (
    SELECT file_id, ledger_id, unnest(texts) AS text, (unnest(range(len(texts))))::INTEGER AS record_no
    FROM (SELECT *, regexp_extract_all(csv_text || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS lines,
                 list_filter(list_transform(lines, lambda line: regexp_replace(line, '\r?\n\z', '')),
                             lambda line: line <> '') AS texts
          FROM journal_files)
), split AS (
    SELECT file_id, ledger_id, record_no, list_transform(
        regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) AS fields
    FROM records
)
SELECT r.file_id, r.record_no, r.ledger_id,
       coalesce(r.fields[list_position(h.fields, 'Date')], '') AS entry_date,
       coalesce(r.fields[list_position(h.fields, 'ID')], '') AS given_no,
       coalesce(r.fields[list_position(h.fields, 'SubjectCode')], '') AS subject_code,
       coalesce(r.fields[list_position(h.fields, 'Amount')], '') AS amount,
       coalesce(r.fields[list_position(h.fields, 'Remarks')], '') AS remarks
FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
