SELECT ledger_id, subject_code, category, subject
FROM ledgers JOIN $chart_scan_nested c USING (scheme_id)
WHERE is_first
