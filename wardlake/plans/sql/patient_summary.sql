SELECT 'age_distribution' AS metric, coalesce(bucket, 'unknown') AS category,
       count(merged_rows) AS count
FROM aged_patients FULL JOIN age_buckets ON age >= first_age AND age < end_age
GROUP BY ALL
UNION ALL
SELECT 'gender_distribution', coalesce(lower(sex), 'unknown'), count(*)
FROM unify_patients GROUP BY ALL
UNION ALL
SELECT 'site_distribution', coalesce(site, 'unknown'), count(*) FROM unify_patients GROUP BY ALL
