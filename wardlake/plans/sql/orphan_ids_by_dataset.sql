SELECT dataset, ingest_date, count(*) AS row_count, count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT patient_id) FILTER (is_orphan) AS orphan_ids,
       avg(if(is_orphan, 0, 1)) AS hit_rate
FROM linked_records
GROUP BY ALL
