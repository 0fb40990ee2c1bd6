SELECT metric, category, count AS value FROM patient_summary WHERE metric != 'gender_distribution'
UNION ALL
SELECT 'patients_with_high_risk_variants', 'all', count(*)
FROM patient_360 WHERE high_risk_variants_count > 0
UNION ALL
SELECT 'patients_with_abnormal_labs', 'all', count(*) FROM patient_360 WHERE abnormal_lab_count > 0
UNION ALL
SELECT 'high_risk_patient_count', 'all', count(*) FROM patient_360 WHERE high_risk_patient
