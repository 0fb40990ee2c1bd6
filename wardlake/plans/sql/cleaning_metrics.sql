SELECT dataset, coalesce(sum(COLUMNS('^rows_|duplicates_removed|nulls_handled')), 0)::BIGINT
FROM unnest(['patients', 'labs', 'diagnoses', 'medications', 'variants', 'notes']) names(dataset)
LEFT JOIN file_counters USING (dataset)
GROUP BY dataset
UNION ALL
SELECT 'patients_unified', (SELECT count(*) FROM cleaned_patients), count(*),
       (SELECT count(*) FROM cleaned_patients) - count(*), 0
FROM unify_patients
