WITH used AS (
    SELECT ledger_id, subject_code, max(posting_date) AS last_date, sum(amount) AS balance FROM postings GROUP BY ALL
), ends AS (
    SELECT ledger_id, max(posting_date) AS ledger_end FROM postings GROUP BY ALL
)
SELECT ledger_id, subject_code, subject, if(last_date IS NULL, 'never_used', 'dormant') AS status, last_date,
       (ledger_end - last_date)::INTEGER AS idle_days, coalesce(balance, 0)::BIGINT AS balance
FROM $account_lookup a LEFT JOIN used USING (ledger_id, subject_code) LEFT JOIN ends USING (ledger_id)
WHERE last_date IS NULL OR ledger_end - last_date > 180
