SELECT patient_id, lab_seen, variant_seen, greatest(lab_seen, variant_seen) AS alert_date, max_hba1c
FROM (
    SELECT patient_id, min(ingest_date) AS lab_seen, max(test_value) AS max_hba1c
    FROM cleaned_labs
    WHERE contains(lower(test_name), 'hba1c') AND test_value > 7
    GROUP BY patient_id
)
JOIN (SELECT patient_id, min(ingest_date) AS variant_seen FROM high_risk_variants GROUP BY ALL)
    USING (patient_id)
