SELECT * EXCLUDE (everything), total_income - total_expenses AS net_income,
       total_assets - total_liabilities AS total_equity,
       everything - total_assets - total_liabilities - total_income - total_expenses AS untotalled
FROM (
    SELECT ledger_id, year_month, sum(amount)::BIGINT AS everything,
           sum(if(subject_code LIKE '100%', amount, 0))::BIGINT AS total_assets,
           sum(if(subject_code LIKE '200%', amount, 0))::BIGINT AS total_liabilities,
           sum(if(subject_code LIKE '400%', amount, 0))::BIGINT AS total_income,
           sum(if(subject_code LIKE '500%', amount, 0))::BIGINT AS total_expenses
    FROM $described_postings
    GROUP BY ALL
)
