SELECT n.ledger_id, n.year_month, if(o.year_month IS NULL, 'new', 'restated') AS status,
       n.total_assets, n.total_liabilities, n.total_income, n.total_expenses,
       n.total_assets - o.total_assets AS assets_change
FROM $stream_balance_sheet n
LEFT JOIN $running_balances o ON o.ledger_id = n.ledger_id AND o.year_month = n.year_month
WHERE o.year_month IS NULL OR n.total_assets <> o.total_assets OR n.total_liabilities <> o.total_liabilities
   OR n.total_income <> o.total_income OR n.total_expenses <> o.total_expenses
