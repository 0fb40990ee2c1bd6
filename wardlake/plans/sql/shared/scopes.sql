-- The sets of ingest dates that unified tables are built from: all, all but the newest, each alone.
WITH days AS (
    SELECT ingest_date FROM cleaned_patients
    UNION
    SELECT ingest_date FROM cleaned_records WHERE dataset != 'notes'
)
SELECT 'all' AS scope, ingest_date FROM days
UNION ALL
SELECT 'before', ingest_date FROM days WHERE ingest_date < (SELECT max(ingest_date) FROM days)
UNION ALL
SELECT ingest_date::VARCHAR, ingest_date FROM days
