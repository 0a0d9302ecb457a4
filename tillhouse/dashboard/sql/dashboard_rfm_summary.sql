SELECT DISTINCT segment, count(*) OVER (PARTITION BY segment) AS segment_customers,
       100 * segment_customers / count(*) OVER () AS segment_pct, count(*) OVER () AS customer_count,
       median(frequency::DOUBLE) OVER () AS median_frequency, median(monetary::DOUBLE) OVER () AS median_monetary
FROM ${dashboard_rfm_segments}
