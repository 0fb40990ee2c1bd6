WITH sides AS (
    SELECT DISTINCT scope, patient_id, labs_count, abnormal_lab_count, high_risk_patient,
           [labs_count, abnormal_lab_count, diagnoses_count, medications_count,
            high_risk_variants_count]::VARCHAR AS figures
    FROM scoped_patient_360
    WHERE patient_id IS NOT NULL
)
SELECT patient_id,
       CASE WHEN b.scope IS NULL THEN 'added' WHEN a.scope IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       b.labs_count AS labs_before, a.labs_count AS labs_after,
       b.abnormal_lab_count AS abnormal_before, a.abnormal_lab_count AS abnormal_after,
       b.high_risk_patient AS high_risk_before, a.high_risk_patient AS high_risk_after
FROM (SELECT * FROM sides WHERE scope = 'before') b
FULL JOIN (SELECT * FROM sides WHERE scope = 'all') a USING (patient_id)
WHERE b.figures IS DISTINCT FROM a.figures
