-- The postings with their month, entry, class digit and payee.
SELECT *,
       strftime(posting_date, '%Y-%m') AS year_month,
       date_trunc('month', posting_date)::DATE AS month_start,
       year(posting_date)::INTEGER AS posting_year,
       posting_no // 10 AS entry_no,
       left(subject_code, 1) AS digit,
       nullif(lower(ltrim(regexp_replace(remarks, '[0-9 ]+\z', ''), ' ')), '') AS payee
FROM postings
