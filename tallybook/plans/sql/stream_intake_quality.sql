SELECT to_timestamp((epoch_us(entered_at) // 21600000000 - back) * 21600) AS window_start, count(*) AS line_count,
       count(*) FILTER (len(failed) > 0) AS invalid_lines, avg((len(failed) > 0)::INTEGER) AS invalid_share,
       sum(if(len(failed) = 0, greatest(try_cast(split_part(amount, '.', 1) AS BIGINT), 0), 0))::BIGINT AS debits
FROM (SELECT *, unnest(range(4)) AS back FROM $judged_lines WHERE origin = 'typed')
GROUP BY ALL
