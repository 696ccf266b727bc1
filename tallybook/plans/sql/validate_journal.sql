SELECT line_id, ledger_id, failed[1] AS reason, len(failed)::INTEGER AS failed_tests
FROM $judged_lines
WHERE origin = 'typed' AND len(failed) > 0
