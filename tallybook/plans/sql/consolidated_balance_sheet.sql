WITH RECURSIVE climbs AS (
    SELECT ledger_id AS member_id, ledger_id, [ledger_id] AS path FROM ledgers
    UNION ALL
    SELECT member_id, parent_id, list_append(path, parent_id)
    FROM climbs JOIN ledgers USING (ledger_id)
    WHERE parent_id IN (SELECT ledger_id FROM ledgers) AND NOT list_contains(path, parent_id)
)
SELECT c.ledger_id, count(DISTINCT member_id) AS member_count, (max(len(path)) - 1)::INTEGER AS depth,
       coalesce(sum(total_assets), 0)::BIGINT AS total_assets,
       coalesce(sum(total_liabilities), 0)::BIGINT AS total_liabilities,
       coalesce(sum(total_income), 0)::BIGINT AS total_income,
       coalesce(sum(total_expenses), 0)::BIGINT AS total_expenses
FROM climbs c LEFT JOIN $class_totals t ON t.ledger_id = c.member_id
GROUP BY ALL
