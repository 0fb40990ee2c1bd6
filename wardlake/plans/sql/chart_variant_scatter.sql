SELECT variant_id, allele_frequency, read_depth,
       if(lower(clinical_significance)
              IN ('pathogenic', 'likely pathogenic', 'uncertain significance', 'benign'),
          lower(clinical_significance), 'other') AS significance_class
FROM cleaned_variants
WHERE allele_frequency IS NOT NULL AND read_depth IS NOT NULL
