SELECT file_id, record_no, ledger_id, parsed_date AS posting_date, parsed_no AS given_no,
       nullif(subject_code, '') AS subject_code, parsed_amount AS amount, nullif(remarks, '') AS remarks,
       (r.entry_date <> '' AND parsed_date IS NULL)::INTEGER + (r.given_no <> '' AND parsed_no IS NULL)::INTEGER
           + (r.amount <> '' AND parsed_amount IS NULL)::INTEGER AS bad_fields
FROM (
    SELECT *,
           if(list_contains(failed, 'bad_date'), NULL, try_cast(entry_date AS DATE)) AS parsed_date,
           if(list_contains(failed, 'bad_id'), NULL, try_cast(split_part(given_no, '.', 1) AS BIGINT)) AS parsed_no,
           if(list_contains(failed, 'bad_amount'), NULL,
              try_cast(split_part(amount, '.', 1) AS BIGINT)) AS parsed_amount
    FROM $judged_lines
    WHERE origin = 'uploaded'
) r
