WITH paused AS (
    SELECT *,
           epoch_us(entered_at) - lag(epoch_us(entered_at)) OVER (PARTITION BY ledger_id ORDER BY entered_at) AS pause
    FROM $judged_lines
    WHERE origin = 'typed'
)
SELECT ledger_id, min(entered_at) AS first_at, max(entered_at) AS last_at, count(*) AS line_count,
       count(*) FILTER (len(failed) > 0) AS invalid_lines,
       sum(if(len(failed) = 0, try_cast(split_part(amount, '.', 1) AS BIGINT), 0))::BIGINT AS imbalance
FROM (SELECT *, sum(if(pause > 1800000000, 1, 0)) OVER (PARTITION BY ledger_id ORDER BY entered_at) AS sitting
      FROM paused)
GROUP BY ledger_id, sitting
