SELECT *, intercept + slope * month_count AS next_month
FROM (
    SELECT ledger_id, subject_code, count(*)::INTEGER AS month_count, regr_slope(spent, x) AS slope,
           regr_intercept(spent, x) AS intercept, if(min(spent) = max(spent), NULL, regr_r2(spent, x)) AS r_squared
    FROM $expense_series
    GROUP BY ALL
)
WHERE month_count >= 6
