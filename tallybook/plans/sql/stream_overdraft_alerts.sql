SELECT line_id, ledger_id, subject_code, balance_after - amount AS balance_before, balance_after,
       row_number() OVER (PARTITION BY ledger_id, subject_code ORDER BY line_id)::INTEGER AS alert_no
FROM (
    SELECT *, (coalesce(opening, 0)
               + sum(amount) OVER (PARTITION BY ledger_id, subject_code ORDER BY line_id))::BIGINT AS balance_after
    FROM $numbered_lines l
    LEFT JOIN (SELECT ledger_id, subject_code, sum(amount) AS opening FROM postings GROUP BY ALL) o
        USING (ledger_id, subject_code)
    WHERE subject_code LIKE '1%'
)
WHERE balance_after < 0 AND balance_after - amount >= 0
