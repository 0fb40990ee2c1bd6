SELECT 'test_distribution' AS metric, test_name AS category, count(*) AS value
FROM cleaned_labs WHERE test_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'missing_test_values', 'all', count(*) FROM cleaned_labs WHERE test_value IS NULL
UNION ALL
SELECT 'out_of_range_by_test', test_name, count(*) FROM lab_quartiles WHERE is_outlier GROUP BY ALL
