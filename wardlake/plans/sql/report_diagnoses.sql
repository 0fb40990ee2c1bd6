(SELECT 'top_10_diagnoses' AS metric, icd10_code AS category, count(*) AS value
 FROM cleaned_diagnoses WHERE icd10_code IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'icd10_chapter_distribution', chapter, count(*) FROM chaptered_diagnoses GROUP BY ALL
UNION ALL
SELECT 'severity_distribution', coalesce(severity, 'unknown'), count(*)
FROM cleaned_diagnoses GROUP BY ALL
UNION ALL
SELECT 'status_distribution', coalesce(status, 'unknown'), count(*)
FROM cleaned_diagnoses GROUP BY ALL
UNION ALL
SELECT 'primary_vs_secondary', if(is_primary IN ('Y', 'y'), 'true', 'false'), count(*)
FROM cleaned_diagnoses WHERE is_primary IN ('Y', 'y', 'N', 'n') GROUP BY ALL
