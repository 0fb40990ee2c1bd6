SELECT coalesce(site, 'unknown') AS site, count(*) AS patient_count,
       count(*) FILTER (high_risk_patient AND alert_date IS NOT NULL) AS both_count,
       count(*) FILTER (high_risk_patient AND alert_date IS NULL) AS flag_only_count,
       count(*) FILTER (NOT high_risk_patient AND alert_date IS NOT NULL) AS cohort_only_count,
       count(*) FILTER (NOT high_risk_patient AND alert_date IS NULL) AS neither_count
FROM patient_360 LEFT JOIN risk_cohort USING (patient_id)
GROUP BY 1
