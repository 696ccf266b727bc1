SELECT line_id, ledger_id, posting_no, min(line_id) OVER (PARTITION BY ledger_id, posting_no) AS kept_line_id,
       if(row_number() OVER (PARTITION BY ledger_id, posting_no, subject_code, amount, remarks ORDER BY line_id) > 1,
          'repeat', 'lost_leg') AS verdict,
       subject_code, amount
FROM $numbered_lines
QUALIFY line_id <> kept_line_id
