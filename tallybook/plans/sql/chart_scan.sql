SELECT file_id, member_no, ledger_id, subject_code, subject, description
FROM $chart_members
WHERE subject_code IS NOT NULL
