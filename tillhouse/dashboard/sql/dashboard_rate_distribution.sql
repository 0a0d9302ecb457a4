-- Quartiles of whole basis points are exact in floating point.
WITH boxed AS (
    SELECT loan_type, interest_rate, (100 * interest_rate)::DOUBLE AS points,
           quantile_cont(points, [0.25, 0.5, 0.75]) OVER (PARTITION BY loan_type) AS q
    FROM loans
),
judged AS (SELECT *, points BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_usual FROM boxed)
SELECT loan_type, count(*) AS loan_count, min(q[1]) / 100 AS q1, min(q[2]) / 100 AS median_rate, min(q[3]) / 100 AS q3,
       min(interest_rate) FILTER (is_usual) AS low_whisker, max(interest_rate) FILTER (is_usual) AS high_whisker,
       count(*) FILTER (NOT is_usual) AS outlier_count
FROM judged
GROUP BY loan_type
