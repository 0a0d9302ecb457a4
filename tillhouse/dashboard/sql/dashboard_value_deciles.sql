-- In tenths of a cent all deciles are whole numbers, so rounding removes all floating-point error.
WITH cut AS (
    SELECT monetary, (1000 * monetary)::DOUBLE AS scaled,
           quantile_cont(scaled, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) OVER () AS edges
    FROM ${customer_measures}
)
SELECT greatest(list_unique([round(edge) FOR edge IN edges IF round(edge) < scaled]), 1)::INT AS value_decile,
       count(*) AS customer_count, avg(monetary) AS mean_value, min(monetary) AS min_value, max(monetary) AS max_value
FROM cut
GROUP BY 1
