SELECT dataset, surviving_id, count(*) FILTER (merged_away) AS recovered_rows,
       count(DISTINCT patient_id) FILTER (merged_away) AS source_ids,
       count(*) FILTER (NOT merged_away) AS own_rows
FROM linked_records JOIN patient_id_crosswalk USING (patient_id)
WHERE surviving_id IS NOT NULL
GROUP BY ALL
HAVING recovered_rows > 0
