-- Every delivered registration of both feeds with cleaned values, repeats included.
SELECT clean_text(patient_id) AS patient_id, clean_text(first_name) AS first_name,
       clean_text(last_name) AS last_name, clean_date(date_of_birth) AS date_of_birth,
       clean_text(sex) AS sex, clean_text(blood_group) AS blood_group,
       clean_date(admission_dt) AS admission_dt, clean_date(discharge_dt) AS discharge_dt,
       clean_text(contact_phone) AS contact_phone, clean_text(contact_email) AS contact_email,
       clean_text(site) AS site, source_file, received_at, received_at::DATE AS ingest_date
FROM (
    SELECT * FROM patients_flat
    UNION ALL
    SELECT patientid, name.given, name.family, birthdate, gender, bloodtype,
           encounter.admissiondate, encounter.dischargedate, contact.phone, contact.email,
           encounter.facility, source_file, received_at
    FROM patients_nested
)
