SELECT ledger_id, year_month,
       (sum(total_assets) OVER w)::BIGINT AS total_assets, (sum(total_liabilities) OVER w)::BIGINT AS total_liabilities,
       (sum(total_income) OVER w)::BIGINT AS total_income, (sum(total_expenses) OVER w)::BIGINT AS total_expenses,
       (sum(net_income) OVER w)::BIGINT AS net_income, (sum(total_equity) OVER w)::BIGINT AS total_equity
FROM $class_totals
WINDOW w AS (PARTITION BY ledger_id ORDER BY year_month)
