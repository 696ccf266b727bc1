SELECT ledger_id, year_month, total_assets, -r.total_liabilities AS total_liabilities,
       -r.total_income AS total_income, total_expenses, -r.total_income - total_expenses AS net_income,
       total_assets + r.total_liabilities AS total_equity
FROM $running_balances r
