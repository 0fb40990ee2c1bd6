SELECT test_partition, ingest_date, if(ingest_date = min(ingest_date) OVER (), 2, 1) AS run,
       count(*) AS row_count, count(DISTINCT patient_id) AS patient_count
FROM foldered_labs
GROUP BY test_partition, ingest_date
