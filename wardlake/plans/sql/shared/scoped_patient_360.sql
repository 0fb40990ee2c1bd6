WITH merged AS (
    SELECT * EXCLUDE (source_file, received_at, ingest_date, person, standing)
    FROM ranked_registrations JOIN scopes USING (ingest_date)
    QUALIFY row_number() OVER (PARTITION BY scope, person ORDER BY standing) = 1
)
SELECT * REPLACE (coalesce(abnormal_lab_count, 0) AS abnormal_lab_count,
                  coalesce(high_risk_variants_count, 0) AS high_risk_variants_count),
       coalesce(abnormal_lab_count > 0 AND high_risk_variants_count > 0, false) AS high_risk_patient
FROM merged
LEFT JOIN scoped_lab_rollup USING (scope, patient_id)
LEFT JOIN scoped_diagnosis_rollup USING (scope, patient_id)
LEFT JOIN scoped_medication_rollup USING (scope, patient_id)
LEFT JOIN scoped_variant_rollup USING (scope, patient_id)
