SELECT ledger_id, subject_code, arg_min(subject, member_no) AS subject, count(*)::INTEGER AS name_count, file_id
FROM $chart_scan c JOIN $newest_charts n USING (ledger_id, file_id)
GROUP BY ALL
