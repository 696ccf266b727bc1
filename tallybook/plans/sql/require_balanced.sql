SELECT *, if(invalid_lines + unbalanced_entries = 0, 'processed', 'stopped') AS status,
       if(invalid_lines + unbalanced_entries = 0,
          (SELECT count(DISTINCT posting_no) FROM $numbered_lines n WHERE n.ledger_id = checked.ledger_id),
          0) AS written_rows
FROM (
    SELECT ledger_id, invalid_lines, count(entry_no) AS unbalanced_entries, min(entry_no) AS first_unbalanced
    FROM (SELECT ledger_id, count(*) FILTER (len(failed) > 0) AS invalid_lines
          FROM $judged_lines WHERE origin = 'typed' GROUP BY ALL) l
    LEFT JOIN $unbalanced_entries u USING (ledger_id)
    GROUP BY ALL
) checked
