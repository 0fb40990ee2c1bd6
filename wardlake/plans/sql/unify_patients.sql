SELECT * EXCLUDE (source_file, received_at, ingest_date, person, standing),
       count(*) OVER (PARTITION BY person) AS merged_rows
FROM ranked_registrations
QUALIFY row_number() OVER (PARTITION BY person ORDER BY standing) = 1
