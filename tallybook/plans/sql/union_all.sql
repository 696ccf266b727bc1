SELECT ledger_id, entry_date, given_no, subject_code, amount, remarks FROM $judged_lines
