SELECT dataset, ingest_date, count(DISTINCT source_file) AS files, sum(copies)::BIGINT AS rows_in,
       count(*) AS rows_out, sum(copies - 1)::BIGINT AS duplicates_removed,
       count(*) OVER history AS batches, (sum(count(*)) OVER history)::BIGINT AS total_rows_out
FROM cleaned_records
GROUP BY dataset, ingest_date
WINDOW history AS (PARTITION BY dataset)
QUALIFY ingest_date = max(ingest_date) OVER history
