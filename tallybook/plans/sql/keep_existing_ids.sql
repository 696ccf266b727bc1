SELECT file_id, record_no, ledger_id, given_no, posting_no FROM $numbered_rows WHERE origin = 'uploaded'
