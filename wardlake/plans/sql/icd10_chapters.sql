SELECT icd10_code, chapter, count(*) AS diagnosis_count FROM chaptered_diagnoses GROUP BY ALL
