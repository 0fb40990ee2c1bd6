SELECT patient_id,
       coalesce(first_name, 'unknown') AS first_name,
       coalesce(last_name, 'unknown') AS last_name,
       date_of_birth,
       coalesce(sex, 'unknown') AS sex,
       coalesce(blood_group, 'unknown') AS blood_group,
       coalesce(admission_dt, usual_admission_dt) AS admission_dt,
       coalesce(discharge_dt, usual_discharge_dt) AS discharge_dt,
       coalesce(contact_phone, 'unknown') AS contact_phone,
       coalesce(contact_email, 'unknown') AS contact_email,
       coalesce(site, 'unknown') AS site,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.admission_dt IS NULL AND usual_admission_dt IS NOT NULL,
              'admission_dt', NULL),
           if(r.blood_group IS NULL, 'blood_group', NULL),
           if(r.contact_email IS NULL, 'contact_email', NULL),
           if(r.contact_phone IS NULL, 'contact_phone', NULL),
           if(r.discharge_dt IS NULL AND usual_discharge_dt IS NOT NULL,
              'discharge_dt', NULL),
           if(r.first_name IS NULL, 'first_name', NULL),
           if(r.last_name IS NULL, 'last_name', NULL),
           if(r.sex IS NULL, 'sex', NULL),
           if(r.site IS NULL, 'site', NULL)
       ) AS imputed
FROM (
    SELECT *,
           DATE '1970-01-01' + floor(median(admission_dt - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_admission_dt,
           DATE '1970-01-01' + floor(median(discharge_dt - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_discharge_dt
    FROM cleaned_patients
    WINDOW file AS (PARTITION BY source_file)
) r
