SELECT m.ledger_id, m.year_month, total_assets AS assets, -total_liabilities AS liabilities, -total_income AS income,
       total_expenses AS expenses, -total_income - total_expenses AS profit,
       total_assets + total_liabilities AS net_worth, m.year_month <> r.year_month AS is_idle
FROM $ledger_months m JOIN $running_balances r ON m.ledger_id = r.ledger_id AND m.year_month >= r.year_month
QUALIFY row_number() OVER (PARTITION BY m.ledger_id, m.year_month ORDER BY r.year_month DESC) = 1
