-- Each registration with its person, and its rank among all: the lower, the better.
SELECT *,
       CASE
           WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
               THEN [lower(first_name), lower(last_name), date_of_birth::VARCHAR,
                     CASE lower(sex) WHEN 'female' THEN 'f' WHEN 'male' THEN 'm'
                          ELSE coalesce(lower(sex), '') END]
           WHEN patient_id IS NOT NULL THEN [patient_id]
           ELSE ['alone', (row_number() OVER (ORDER BY p))::VARCHAR]
       END AS person,
       dense_rank() OVER (
           ORDER BY list_count([patient_id, first_name, last_name, sex, blood_group, contact_phone,
                                contact_email, site])
                    + list_count([date_of_birth, admission_dt, discharge_dt]) DESC,
                    patient_id, first_name, last_name, date_of_birth, sex, blood_group,
                    admission_dt, discharge_dt, contact_phone, contact_email, site
       ) AS standing
FROM cleaned_patients p
