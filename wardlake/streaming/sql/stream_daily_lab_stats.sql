SELECT test_name, collection_date, count(*) AS value_count, avg(test_value) AS mean_value,
       min(test_value) AS min_value, max(test_value) AS max_value
FROM cleaned_labs
WHERE test_name IS NOT NULL AND test_value IS NOT NULL AND collection_date IS NOT NULL
GROUP BY ALL
