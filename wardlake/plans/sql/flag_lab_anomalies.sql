SELECT *, is_extreme OR is_duplicate_visit OR is_orphan AS is_anomaly
FROM (
    SELECT lab_result_id, patient_id, test_name, collection_date, test_value, threshold_low,
           threshold_high, is_extreme,
           count(*) OVER (PARTITION BY patient_id, test_name, collection_date) > 1
               AS is_duplicate_visit,
           NOT EXISTS (SELECT 1 FROM unify_patients p WHERE p.patient_id = l.patient_id)
               AS is_orphan
    FROM lab_quartiles l
)
