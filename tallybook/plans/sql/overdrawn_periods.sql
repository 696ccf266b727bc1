SELECT ledger_id, subject_code, min(posting_date) AS first_day, max(posting_date) AS last_day,
       count(*)::INTEGER AS day_count, min(balance) AS lowest_balance, bool_or(posting_date = ledger_end) AS still_open
FROM (
    SELECT *,
           posting_date - row_number() OVER (PARTITION BY ledger_id, subject_code ORDER BY posting_date)::INTEGER AS run
    FROM $daily_balances
    WHERE subject_code LIKE '1%' AND balance < 0 AND posting_date <= ledger_end
)
GROUP BY ledger_id, subject_code, run
