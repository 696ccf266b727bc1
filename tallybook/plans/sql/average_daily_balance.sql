SELECT ledger_id, subject_code, strftime(posting_date, '%Y-%m') AS year_month, avg(balance) AS average_balance,
       min(balance) AS lowest_balance, max(balance) AS highest_balance
FROM $daily_balances
GROUP BY ALL
