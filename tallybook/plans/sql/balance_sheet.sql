SELECT * FROM $month_account_grid g JOIN $running_balances r USING (ledger_id, year_month)
