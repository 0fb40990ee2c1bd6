SELECT scope, patient_id, count(*) AS high_risk_variants_count,
       first(gene ORDER BY uses DESC, gene) AS top_gene
FROM (
    SELECT *, count(gene) OVER (PARTITION BY scope, patient_id, gene) AS uses
    FROM high_risk_variants JOIN scopes USING (ingest_date)
)
GROUP BY scope, patient_id
