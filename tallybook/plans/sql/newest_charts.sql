SELECT ledger_id, max(file_id) AS file_id FROM chart_files GROUP BY ledger_id
