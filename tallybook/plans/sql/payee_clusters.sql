-- Two names are one edit apart if they are equal after the same position is cut from the longer or from both.
WITH RECURSIVE payees AS (
    SELECT payee, count(*) AS posting_count
    FROM $described_postings
    WHERE payee IS NOT NULL AND digit = '5'
    GROUP BY ALL
), names AS (
    SELECT payee FROM payees WHERE length(payee) BETWEEN 8 AND 60
), cuts AS (
    SELECT payee, n, substr(payee, 1, n) || substr(payee, n + 2) AS rest
    FROM (SELECT payee, unnest(range(length(payee))) AS n FROM names)
), links AS (
    SELECT a.payee, b.payee AS other FROM cuts a JOIN cuts b USING (n, rest)
    UNION SELECT c.payee, n.payee FROM cuts c JOIN names n ON c.rest = n.payee
    UNION SELECT n.payee, c.payee FROM cuts c JOIN names n ON c.rest = n.payee
), reach AS (
    SELECT payee, payee AS other FROM payees
    UNION
    SELECT r.payee, l.other FROM reach r JOIN links l ON l.payee = r.other
)
SELECT p.payee, first(o.payee ORDER BY o.posting_count DESC, o.payee) AS standard_payee,
       count(*)::INTEGER AS cluster_size, p.posting_count
FROM payees p JOIN reach r ON r.payee = p.payee JOIN payees o ON o.payee = r.other
GROUP BY ALL
