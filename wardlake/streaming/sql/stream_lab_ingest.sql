SELECT test_partition, ingest_date, count(*) AS row_count, count(test_value) AS value_count,
       count(collection_date) AS dated_count
FROM foldered_labs
GROUP BY ALL
