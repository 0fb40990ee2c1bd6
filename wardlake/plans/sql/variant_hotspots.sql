SELECT gene, count(allele_frequency) AS count, avg(allele_frequency) AS mean,
       median(allele_frequency) AS median, quantile_cont(allele_frequency, 0.25) AS p25,
       quantile_cont(allele_frequency, 0.75) AS p75, min(allele_frequency) AS min,
       max(allele_frequency) AS max
FROM high_risk_variants
WHERE gene IS NOT NULL
GROUP BY gene
ORDER BY count DESC, gene
LIMIT 5
