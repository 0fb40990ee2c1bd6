SELECT dataset, source_file,
       dataset || '_'
           || trim(replace(regexp_replace(lower(source_file), '[^a-z0-9_.-]+', '_', 'g'), '.', '_'),
                   '_')
           || '_analytics.json' AS report_name,
       count(*) AS row_count, strftime(max(received_at), '%Y-%m-%d %H:%M:%S') AS generated,
       first(subject ORDER BY uses DESC, subject) AS top_value, max(uses) AS top_count
FROM (
    SELECT *, count(subject) OVER (PARTITION BY dataset, source_file, subject) AS uses
    FROM cleaned_records
)
GROUP BY dataset, source_file
