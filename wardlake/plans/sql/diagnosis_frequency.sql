SELECT chapter, count(DISTINCT patient_id) AS patient_count
FROM chaptered_diagnoses
GROUP BY chapter
ORDER BY patient_count DESC, chapter
LIMIT 15
