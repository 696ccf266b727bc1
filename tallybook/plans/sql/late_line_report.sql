SELECT ledger_id, strftime(typed_on, '%Y-%m') AS typed_month, count(*) AS line_count,
       count(*) FILTER (date_trunc('month', posting_date) < date_trunc('month', typed_on)) AS back_dated,
       count(*) FILTER (typed_on < posting_date) AS dated_ahead,
       median(typed_on - posting_date)::DOUBLE AS median_lag, max(typed_on - posting_date)::INTEGER AS max_lag
FROM (SELECT *, make_timestamp(epoch_us(entered_at))::DATE AS typed_on FROM $numbered_lines)
GROUP BY ALL
