SELECT * FROM (SELECT patient_id FROM risk_cohort) LEFT JOIN patient_360 USING (patient_id)
