SELECT variant_id,
       patient_id,
       coalesce(gene, 'unknown') AS gene,
       coalesce(chromosome, 'unknown') AS chromosome,
       coalesce("position", usual_position) AS position,
       coalesce(ref_allele, 'unknown') AS ref_allele,
       coalesce(alt_allele, 'unknown') AS alt_allele,
       coalesce(variant_type, 'unknown') AS variant_type,
       coalesce(allele_frequency, usual_allele_frequency) AS allele_frequency,
       coalesce(read_depth, usual_read_depth) AS read_depth,
       coalesce(clinical_significance, 'unknown') AS clinical_significance,
       coalesce(sample_date, usual_sample_date) AS sample_date,
       coalesce(sequencing_platform, 'unknown') AS sequencing_platform,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.allele_frequency IS NULL AND usual_allele_frequency IS NOT NULL,
              'allele_frequency', NULL),
           if(r.alt_allele IS NULL, 'alt_allele', NULL),
           if(r.chromosome IS NULL, 'chromosome', NULL),
           if(r.clinical_significance IS NULL, 'clinical_significance', NULL),
           if(r.gene IS NULL, 'gene', NULL),
           if(r."position" IS NULL AND usual_position IS NOT NULL,
              'position', NULL),
           if(r.read_depth IS NULL AND usual_read_depth IS NOT NULL,
              'read_depth', NULL),
           if(r.ref_allele IS NULL, 'ref_allele', NULL),
           if(r.sample_date IS NULL AND usual_sample_date IS NOT NULL,
              'sample_date', NULL),
           if(r.sequencing_platform IS NULL, 'sequencing_platform', NULL),
           if(r.variant_type IS NULL, 'variant_type', NULL)
       ) AS imputed
FROM (
    SELECT *,
           median("position") OVER file AS usual_position,
           median(allele_frequency) OVER file AS usual_allele_frequency,
           median(read_depth) OVER file AS usual_read_depth,
           DATE '1970-01-01' + floor(median(sample_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_sample_date
    FROM cleaned_variants
    WINDOW file AS (PARTITION BY source_file)
) r
