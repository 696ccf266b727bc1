SELECT *, total_income - total_expenses AS net_income, total_assets - total_liabilities AS total_equity
FROM (
    SELECT r.file_id, r.row_no, r.ledger_id, r.year_month,
           coalesce(sum(amount) FILTER (column_name LIKE '100%'), 0)::BIGINT AS total_assets,
           coalesce(sum(amount) FILTER (column_name LIKE '200%'), 0)::BIGINT AS total_liabilities,
           coalesce(sum(amount) FILTER (column_name LIKE '400%'), 0)::BIGINT AS total_income,
           coalesce(sum(amount) FILTER (column_name LIKE '500%'), 0)::BIGINT AS total_expenses
    FROM $saved_rows r
    LEFT JOIN $saved_cells c ON c.shape = r.shape AND c.file_id = r.file_id AND c.row_no <= r.row_no
    WHERE r.shape = 'pivot'
    GROUP BY ALL
)
