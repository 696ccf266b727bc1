SELECT * EXCLUDE (contra_code), row_number() OVER w AS row_no, (sum(amount) OVER w)::BIGINT AS balance, contra_code
FROM (
    SELECT p.ledger_id, p.posting_no, p.subject_code, p.posting_date, p.amount,
           if(count(DISTINCT o.subject_code) > 1, 'split', min(o.subject_code)) AS contra_code
    FROM postings p
    LEFT JOIN postings o ON o.ledger_id = p.ledger_id AND o.posting_no // 10 = p.posting_no // 10
                        AND sign(o.amount) * sign(p.amount) = -1
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY ledger_id, subject_code ORDER BY posting_date, posting_no)
