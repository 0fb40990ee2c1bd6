WITH cells AS (
    SELECT 'labs' AS dataset, source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL FROM lab_values
    UNION ALL BY NAME
    SELECT 'diagnoses' AS dataset, source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL
    FROM diagnosis_values
    UNION ALL BY NAME
    SELECT 'medications' AS dataset, source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL
    FROM medication_values
    UNION ALL BY NAME
    SELECT 'variants' AS dataset, source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL
    FROM variant_values
    UNION ALL BY NAME
    SELECT 'notes' AS dataset, source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL
    FROM note_values
), repeats AS (
    SELECT dataset, source_file, sum(copies - 1)::BIGINT AS duplicate_rows
    FROM cleaned_records GROUP BY ALL
)
SELECT dataset, source_file, column_name, count(*) AS row_count,
       count(*) FILTER (is_null) AS null_count, duplicate_rows
FROM (
    UNPIVOT cells ON COLUMNS(* EXCLUDE (dataset, source_file, received_at, ingest_date))
    INTO NAME column_name VALUE is_null
)
JOIN repeats USING (dataset, source_file)
GROUP BY ALL
