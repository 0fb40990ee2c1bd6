SELECT dataset, ingest_date, segment, count(*) AS row_count,
       count(*) FILTER (flag IN ('Y', 'y')) AS true_count,
       count(*) FILTER (flag IN ('N', 'n')) AS false_count
FROM (
    SELECT 'diagnoses' AS dataset, ingest_date, 'all' AS segment, is_primary AS flag
    FROM cleaned_diagnoses
    UNION ALL SELECT 'labs', ingest_date, coalesce(test_name, 'unknown'), NULL FROM cleaned_labs
    UNION ALL SELECT 'medications', ingest_date, 'all', NULL FROM cleaned_medications
    UNION ALL SELECT 'variants', ingest_date, 'all', NULL FROM cleaned_variants
    UNION ALL SELECT 'notes', ingest_date, standard_category, is_addendum FROM categorized_notes
)
GROUP BY ALL
