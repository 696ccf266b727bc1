SELECT * EXCLUDE (subject), NULL::BIGINT AS line_id FROM postings
UNION ALL
SELECT * FROM $dedup_keep_first l ANTI JOIN postings USING (ledger_id, posting_no)
