(SELECT 'top_10_medications' AS metric, medication_name AS category, count(*) AS value
 FROM cleaned_medications
 WHERE medication_name IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'status_distribution', coalesce(status, 'unknown'), count(*)
FROM cleaned_medications GROUP BY ALL
