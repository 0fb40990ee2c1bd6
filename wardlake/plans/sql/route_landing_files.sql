SELECT file_id, nullif(regexp_extract(name, '\.(csv|json|parquet|xlsx|xls)$', 1), '') AS file_format,
       CASE
           WHEN regexp_matches(name, 'note') THEN 'notes'
           WHEN regexp_matches(name, 'diagnos|icd') THEN 'diagnoses'
           WHEN regexp_matches(name, 'variant|genomic') THEN 'variants'
           WHEN regexp_matches(name, 'lab|test') THEN 'labs'
           WHEN regexp_matches(name, 'patient') THEN 'patients'
           WHEN regexp_matches(name, 'medication') THEN 'medications'
       END AS dataset,
       trim(replace(regexp_replace(name, '[^a-z0-9_.-]+', '_', 'g'), '.', '_'), '_') AS safe_name,
       modified_at::DATE AS ingest_date
FROM (SELECT *, lower(file_name) AS name FROM landing_files)
