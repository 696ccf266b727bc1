-- Each asset and liability account's balance on every day from its first month to its ledger's last.
WITH accounts AS (
    SELECT ledger_id, subject_code, min(posting_date) AS opened,
           max(max(posting_date)) OVER (PARTITION BY ledger_id) AS ledger_end
    FROM postings
    GROUP BY ledger_id, subject_code
), days AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', opened), last_day(ledger_end), INTERVAL 1 DAY))::DATE AS posting_date
    FROM accounts
    WHERE left(subject_code, 1) IN ('1', '2')
)
SELECT days.*,
       (sum(coalesce(moved, 0)) OVER (PARTITION BY ledger_id, subject_code ORDER BY posting_date))::BIGINT AS balance
FROM days
LEFT JOIN (SELECT ledger_id, subject_code, posting_date, sum(amount) AS moved FROM postings GROUP BY ALL) m
    USING (ledger_id, subject_code, posting_date)
