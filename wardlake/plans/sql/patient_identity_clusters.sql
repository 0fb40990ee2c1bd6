WITH RECURSIVE links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM ranked_registrations a JOIN ranked_registrations b USING (person)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM cleaned_patients a
    JOIN cleaned_patients b
        ON a.date_of_birth = b.date_of_birth AND lower(a.contact_email) = lower(b.contact_email)
), reachable AS (
    SELECT one, other FROM links WHERE one IS NOT NULL AND other IS NOT NULL
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT one AS patient_id, min(other) AS cluster_id, count(other) AS cluster_size
FROM reachable
GROUP BY one
