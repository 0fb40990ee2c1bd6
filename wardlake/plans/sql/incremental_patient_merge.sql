WITH arrivals AS (
    SELECT person, ingest_date, count(*) AS rows_in, min(standing) AS offered,
           min(min(standing)) OVER (
               PARTITION BY person ORDER BY ingest_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS held
    FROM ranked_registrations
    GROUP BY person, ingest_date
)
SELECT ingest_date, sum(rows_in)::BIGINT AS rows_in, count(*) - count(held) AS inserted,
       count(*) FILTER (offered < held) AS replaced,
       (sum(count(*) - count(held)) OVER (ORDER BY ingest_date))::BIGINT AS total_patients
FROM arrivals
GROUP BY ingest_date
