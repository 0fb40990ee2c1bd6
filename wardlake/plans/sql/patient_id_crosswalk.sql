WITH ids AS (
    SELECT patient_id, min(kept_id) AS successor, count(*) AS registrations
    FROM (
        SELECT *, first(patient_id) OVER (PARTITION BY person ORDER BY standing) AS kept_id
        FROM ranked_registrations
    )
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT patient_id, if(survives, patient_id, successor) AS surviving_id,
       survives IS NULL AS merged_away, registrations
FROM ids
LEFT JOIN (SELECT DISTINCT patient_id, true AS survives FROM unify_patients) USING (patient_id)
