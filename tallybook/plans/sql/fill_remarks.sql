SELECT b.line_id, b.ledger_id, arg_max(d.remarks, d.line_id) AS filled_remarks, max(d.line_id) AS donor_line_id
FROM journal_lines b
LEFT JOIN (SELECT * FROM journal_lines WHERE replace(remarks, ' ', '') <> '' AND entry_date <> '') d
       ON d.ledger_id = b.ledger_id AND d.entry_date = b.entry_date AND d.line_id < b.line_id
WHERE coalesce(replace(b.remarks, ' ', ''), '') = '' AND coalesce(b.given_no, '') = ''
GROUP BY ALL
