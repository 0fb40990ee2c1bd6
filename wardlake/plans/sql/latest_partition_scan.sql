SELECT variant_id, patient_id, gene, clinical_significance, sample_date, source_file, ingest_date
FROM cleaned_variants
QUALIFY ingest_date = max(ingest_date) OVER ()
