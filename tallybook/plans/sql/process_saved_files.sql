WITH files(kind, source_id) AS (
    SELECT 'pivot', file_id FROM pivot_files
    UNION ALL SELECT 'sheet', file_id FROM sheet_files
    UNION ALL SELECT 'chart', scheme_id FROM category_files
), made(kind, source_id, figure) AS (
    SELECT 'pivot', file_id, net_income + total_equity FROM $sheet_from_saved_pivot
    UNION ALL SELECT 'sheet', file_id, coalesce(amount, 0) FROM $carryover_from_saved_sheet
    UNION ALL SELECT 'chart', scheme_id, length(concat(category, subject))
    FROM journal_lines JOIN ledgers USING (ledger_id) JOIN $ledger_categories c USING (ledger_id, subject_code)
)
SELECT kind, source_id, count(figure) AS row_count, coalesce(sum(figure), 0)::BIGINT AS control_total
FROM files LEFT JOIN made USING (kind, source_id)
GROUP BY kind, source_id
