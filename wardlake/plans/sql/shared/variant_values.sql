-- Every delivered variant with cleaned values, repeats included.
SELECT clean_text(variant_id) AS variant_id, clean_text(patient_ref) AS patient_id,
       clean_text(gene) AS gene, clean_text(chromosome) AS chromosome, "position",
       clean_text(ref_allele) AS ref_allele, clean_text(alt_allele) AS alt_allele,
       clean_text(variant_type) AS variant_type,
       if(isfinite(allele_frequency), allele_frequency, NULL) AS allele_frequency, read_depth,
       clean_text(clinical_significance) AS clinical_significance,
       clean_date(sample_date) AS sample_date,
       clean_text(sequencing_platform) AS sequencing_platform,
       source_file, received_at, received_at::DATE AS ingest_date
FROM genomic_variants
