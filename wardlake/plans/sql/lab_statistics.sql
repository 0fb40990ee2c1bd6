SELECT 'stat' AS record_type, test_name, avg(test_value) AS mean, median(test_value) AS median,
       stddev_samp(test_value) AS std, count(*) AS count,
       count(*) FILTER (is_outlier) AS out_of_range_count, NULL::VARCHAR AS period
FROM lab_quartiles
WHERE test_name IS NOT NULL AND test_value IS NOT NULL
GROUP BY test_name
UNION ALL
SELECT 'trend', word, avg(test_value), NULL, NULL, NULL, NULL, strftime(collection_date, '%Y-%m')
FROM cleaned_labs
JOIN unnest(['hba1c', 'creatinine']) words(word) ON contains(lower(test_name), word)
WHERE test_value IS NOT NULL AND collection_date IS NOT NULL
GROUP BY ALL
