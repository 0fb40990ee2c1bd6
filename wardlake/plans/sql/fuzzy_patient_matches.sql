-- DuckDB's levenshtein counts bytes, so names are compared around each position by code point.
WITH people AS (
    SELECT patient_id, date_of_birth, unnest([1, 2]) AS part,
           unnest([lower(first_name), lower(last_name)]) AS kept,
           unnest([lower(last_name), lower(first_name)]) AS name
    FROM unify_patients
)
SELECT DISTINCT least(a.patient_id, b.patient_id) AS patient_id_a,
       greatest(a.patient_id, b.patient_id) AS patient_id_b, date_of_birth
FROM (SELECT *, unnest(range(length(name))) AS place FROM people) a
JOIN people b USING (date_of_birth, part, kept)
WHERE a.patient_id != b.patient_id AND a.name != b.name
  AND length(a.name) - length(b.name) IN (0, 1)
  AND left(a.name, place) = left(b.name, place)
  AND ends_with(b.name, substr(a.name, place + 2))
