SELECT *, true AS is_anomaly
FROM (
    SELECT 'unified' AS dataset, patient_id, 'date_of_birth' AS field,
           date_of_birth::VARCHAR AS value, 'impossible_age' AS reason,
           0::DOUBLE AS threshold_low, 120::DOUBLE AS threshold_high
    FROM aged_patients WHERE age < 0 OR age > 120
    UNION ALL
    SELECT 'unified', patient_id, 'patient_id|date_of_birth', NULL, 'missing_critical_fields',
           NULL, NULL
    FROM unify_patients WHERE patient_id IS NULL OR date_of_birth IS NULL
    UNION ALL
    SELECT 'labs', patient_id, 'test_value', printf('%.4f', test_value),
           'extreme_lab_value:' || test_name, threshold_low, threshold_high
    FROM flag_lab_anomalies WHERE is_extreme
    UNION ALL
    SELECT 'labs', patient_id, 'patient_id|test_name|collection_date', NULL, 'duplicate_visit',
           NULL, NULL
    FROM flag_lab_anomalies WHERE is_duplicate_visit
    UNION ALL
    SELECT dataset, patient_id, 'patient_id', patient_id, 'orphan_record', NULL, NULL
    FROM linked_records WHERE is_orphan
)
