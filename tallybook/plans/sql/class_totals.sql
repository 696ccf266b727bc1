SELECT * EXCLUDE (everything), total_income - total_expenses AS net_income,
       total_assets - total_liabilities AS total_equity,
       everything - total_assets - total_liabilities - total_income - total_expenses AS untotalled
FROM (
    SELECT ledger_id, year_month, sum(amount)::BIGINT AS everything,
           sum(if(digit = '1', amount, 0))::BIGINT AS total_assets,
           sum(if(digit = '2', amount, 0))::BIGINT AS total_liabilities,
           sum(if(digit = '4', amount, 0))::BIGINT AS total_income,
           sum(if(digit = '5', amount, 0))::BIGINT AS total_expenses
    FROM $described_postings
    GROUP BY ALL
)
