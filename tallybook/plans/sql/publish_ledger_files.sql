WITH closed AS (
    SELECT ledger_id, posting_no AS place, is_carryover, [
        strftime(posting_date, '%Y-%m-%d'), posting_no::VARCHAR, subject_code, amount::VARCHAR, remarks, subject,
        if(is_carryover, NULL, year(posting_date)::VARCHAR), if(is_carryover, NULL, month(posting_date)::VARCHAR)
    ] AS fields
    FROM $month_end_close
), sheet AS (
    SELECT * EXCLUDE (subject_code, movement), list(subject_code ORDER BY subject_code) AS codes,
           list(movement::VARCHAR ORDER BY subject_code) AS movements
    FROM $balance_sheet
    GROUP BY ALL
), lines AS (
    SELECT ledger_id, 'closed.csv' AS file_name, place, fields FROM closed
    UNION ALL
    SELECT ledger_id, 'journal.csv', place, fields FROM closed WHERE NOT is_carryover
    UNION ALL
    SELECT DISTINCT ledger_id, unnest(['journal.csv', 'closed.csv']), NULL::BIGINT,
           ['Date', 'ID', 'SubjectCode', 'Amount', 'Remarks', 'Subject', 'Year', 'Month']
    FROM sheet
    UNION ALL
    SELECT DISTINCT ledger_id, 'sheet.csv', NULL::BIGINT, ['YearMonth'] || codes
           || ['TotalAssets', 'TotalLiabilities', 'TotalIncome', 'TotalExpenses', 'NetIncome', 'TotalEquity']
    FROM sheet
    UNION ALL
    SELECT ledger_id, 'sheet.csv', replace(year_month, '-', '')::BIGINT, [year_month] || movements
           || [total_assets, total_liabilities, total_income, total_expenses, net_income, total_equity]::VARCHAR[]
    FROM sheet
), files AS (
    SELECT ledger_id, file_name, count(place) AS record_count, string_agg(array_to_string(
        [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, '')) FOR f IN fields], ','
    ) || chr(10), '' ORDER BY place NULLS FIRST) AS content
    FROM lines
    GROUP BY ALL
)
SELECT ledger_id, file_name, record_count, strlen(content) AS byte_count, sha256(content) AS sha256 FROM files
