SELECT * EXCLUDE (subject), false AS is_carryover FROM postings
UNION ALL
SELECT *, true
FROM (
    SELECT ledger_id, (strftime(posting_date, '%Y%m%d') || if(balance >= 0, '991', '990'))::BIGINT AS posting_no,
           posting_date, subject_code, balance AS amount, 'Carryover 99' AS remarks
    FROM $carried_figures
) carried
ANTI JOIN postings USING (ledger_id, posting_no, subject_code, amount, remarks)
