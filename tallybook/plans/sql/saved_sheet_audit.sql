WITH cells AS $summary_scan,
terms(column_name, digit, sign) AS (
    VALUES ('TotalAssets', '1', 1), ('TotalLiabilities', '2', 1), ('TotalIncome', '4', 1), ('TotalExpenses', '5', 1),
           ('NetIncome', '4', 1), ('NetIncome', '5', -1), ('TotalEquity', '1', 1), ('TotalEquity', '2', -1)
), checked AS (
    SELECT s.file_id, s.row_no, s.column_no, s.amount,
           coalesce(sum(sign * c.amount), 0) AS broad,
           coalesce(sum(sign * c.amount) FILTER (starts_with(c.column_name, digit || '00')), 0) AS narrow
    FROM cells s JOIN terms USING (column_name)
    LEFT JOIN cells c ON c.file_id = s.file_id AND c.row_no <= s.row_no AND left(c.column_name, 1) = digit
    GROUP BY ALL
), counts AS (
    SELECT file_id, ledger_id, count(row_no)::INTEGER AS checked_cells,
           (count(row_no) FILTER (amount IS DISTINCT FROM broad))::INTEGER AS broad_mismatches,
           (count(row_no) FILTER (amount IS DISTINCT FROM narrow))::INTEGER AS narrow_mismatches
    FROM (SELECT DISTINCT file_id, ledger_id FROM cells) files LEFT JOIN checked USING (file_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN broad_mismatches = 0 THEN 'broad' WHEN narrow_mismatches = 0 THEN 'narrow'
               ELSE 'neither' END AS verdict
FROM counts
