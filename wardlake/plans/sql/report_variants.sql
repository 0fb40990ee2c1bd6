SELECT 'clinical_significance_distribution' AS metric,
       coalesce(lower(clinical_significance), 'unknown') AS category, count(*)::DOUBLE AS value
FROM cleaned_variants GROUP BY ALL
UNION ALL
SELECT 'variant_type_distribution', coalesce(lower(variant_type), 'unknown'), count(*)
FROM cleaned_variants GROUP BY ALL
UNION ALL
SELECT 'high_risk_variant_count', 'all', count(*) FROM high_risk_variants
UNION ALL
(SELECT 'top_10_mutated_genes', gene, count(*)
 FROM cleaned_variants WHERE gene IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'allele_frequency_stats', unnest(['mean', 'median', 'min', 'max', 'count']),
       unnest([avg(allele_frequency), median(allele_frequency), min(allele_frequency),
               max(allele_frequency), count(allele_frequency)])
FROM cleaned_variants
