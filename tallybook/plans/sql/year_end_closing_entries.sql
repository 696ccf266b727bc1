WITH results AS (
    SELECT ledger_id, make_date(posting_year, 12, 31) AS posting_date, subject_code, sum(amount) AS result
    FROM $described_postings
    WHERE digit IN ('4', '5')
    GROUP BY ledger_id, posting_year, subject_code
    HAVING sum(amount) <> 0
)
SELECT ledger_id, posting_date, subject_code, (-result)::BIGINT AS amount FROM results
UNION ALL
SELECT ledger_id, posting_date, '300', sum(result)::BIGINT FROM results GROUP BY ledger_id, posting_date
