SELECT ledger_id, year_month, -total_income - total_expenses AS net_income,
       total_assets + total_liabilities AS total_equity
FROM $class_totals
