WITH delivered AS (
    SELECT * EXCLUDE (source_file, received_at)
    FROM (
        SELECT 'labs' AS dataset, lab_result_id AS id, * FROM lab_values
        UNION ALL BY NAME
        SELECT 'diagnoses' AS dataset, diagnosis_id AS id, * FROM diagnosis_values
        UNION ALL BY NAME
        SELECT 'medications' AS dataset, medication_id AS id, * FROM medication_values
        UNION ALL BY NAME
        SELECT 'variants' AS dataset, variant_id AS id, * FROM variant_values
        UNION ALL BY NAME
        SELECT 'notes' AS dataset, note_id AS id, * FROM note_values
    )
    WHERE id IS NOT NULL
), versions AS (
    SELECT * EXCLUDE (ingest_date), min(ingest_date) AS version_since,
           list(DISTINCT ingest_date) AS days
    FROM delivered
    GROUP BY ALL
), arrivals AS (
    SELECT dataset, version_since, unnest(days) AS ingest_date,
           min(version_since) OVER (PARTITION BY dataset, id) AS id_since
    FROM versions
)
SELECT dataset, ingest_date, count(*) FILTER (ingest_date = id_since) AS new_records,
       count(*) FILTER (ingest_date = version_since AND ingest_date > id_since) AS corrections,
       count(*) FILTER (ingest_date > version_since) AS unchanged_resends
FROM arrivals
GROUP BY ALL
