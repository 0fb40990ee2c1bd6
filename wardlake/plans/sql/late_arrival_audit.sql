SELECT coalesce(site_name, 'unknown') AS site_name, count(*) AS result_count,
       median(delay) AS median_days, quantile_cont(delay, 0.95) AS p95_days,
       quantile_cont(delay, 0.99) AS p99_days, max(delay)::INTEGER AS max_days
FROM (SELECT *, ingest_date - collection_date AS delay FROM cleaned_labs)
WHERE delay IS NOT NULL
GROUP BY 1
