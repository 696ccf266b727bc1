SELECT *, typed_amount - booked_balance AS difference
FROM (
    SELECT line_id, l.ledger_id, l.subject_code, l.posting_date, l.amount AS typed_amount,
           coalesce(sum(p.amount), 0)::BIGINT AS booked_balance
    FROM $numbered_lines l
    LEFT JOIN postings p
           ON p.ledger_id = l.ledger_id AND p.subject_code = l.subject_code AND p.posting_date < l.posting_date
    WHERE left(l.subject_code, 1) IN ('1', '2') AND starts_with(lower(l.remarks), 'brought forward')
    GROUP BY ALL
)
