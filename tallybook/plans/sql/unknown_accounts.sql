SELECT line_id, ledger_id, subject_code, amount,
       CASE WHEN n.file_id IS NULL THEN 'no_chart'
            WHEN n.file_id IN (SELECT file_id FROM $readable_json WHERE shape = 'flat') THEN 'unknown_code'
            ELSE 'unreadable_chart' END AS cause
FROM $numbered_lines l
ANTI JOIN $account_lookup a USING (ledger_id, subject_code)
LEFT JOIN $newest_charts n USING (ledger_id)
