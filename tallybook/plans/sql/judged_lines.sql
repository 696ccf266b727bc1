-- Typed lines and uploaded records, each with the list of the tests that it fails.
SELECT *, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(entry_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                           AND try_cast(entry_date AS DATE) >= DATE '0001-01-01', false) THEN 'bad_date' END,
    CASE WHEN given_no <> '' AND NOT regexp_full_match(given_no, '[0-9]{1,18}(\.0)?') THEN 'bad_id' END,
    CASE WHEN NOT regexp_full_match(coalesce(subject_code, ''), '[0-9]{3}') THEN 'bad_code' END,
    CASE WHEN NOT regexp_full_match(coalesce(amount, ''), '-?[0-9]{1,12}(\.0)?') THEN 'bad_amount' END,
    CASE WHEN coalesce(given_no, '') = ''
          AND NOT regexp_full_match(right(coalesce(remarks, ''), 2), '[0-9]+') THEN 'bad_remarks' END
], lambda reason: reason IS NOT NULL) AS failed
FROM (
    SELECT 'typed' AS origin, * FROM journal_lines
    UNION ALL BY NAME
    SELECT 'uploaded' AS origin, * FROM $journal_scan_text
)
