SELECT 'gender' AS chart, category AS label,
       (row_number() OVER (ORDER BY count DESC, category))::INTEGER AS position, count
FROM patient_summary
WHERE metric = 'gender_distribution'
UNION ALL
SELECT 'chapters', chapter, (row_number() OVER (ORDER BY patient_count, chapter))::INTEGER,
       patient_count
FROM diagnosis_frequency
UNION ALL
SELECT 'high_risk', 'High-risk', 1, count(*) FROM high_risk_patients
UNION ALL
SELECT 'high_risk', 'Other', 2, greatest((SELECT count(*) FROM unify_patients) - count(*), 0)
FROM high_risk_patients
