SELECT *, coalesce(trailing_mean > 0 AND spent > 2 * trailing_mean, false) AS is_spike
FROM (
    SELECT ledger_id, subject_code, year_month, spent, spent - lag(spent) OVER w AS month_change,
           (lag(spent, 1) OVER w + lag(spent, 2) OVER w + lag(spent, 3) OVER w) / 3 AS trailing_mean
    FROM $expense_series
    WINDOW w AS (PARTITION BY ledger_id, subject_code ORDER BY year_month)
)
