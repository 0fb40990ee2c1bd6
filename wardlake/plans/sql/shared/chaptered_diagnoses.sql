SELECT *, upper(left(icd10_code, 1)) AS letter,
       TRY_CAST(left(regexp_replace(icd10_code, '[^0-9]', '', 'g'), 2) AS INTEGER) AS number,
       CASE
           WHEN unicode(icd10_code) > 127 THEN 'unknown'
           WHEN letter IN ('A', 'B') THEN 'Infectious and parasitic'
           WHEN letter = 'C' THEN 'Neoplasms'
           WHEN letter = 'D' THEN if(number <= 48, 'Neoplasms', 'Blood/immune')
           WHEN letter = 'E' THEN 'Endocrine/metabolic'
           WHEN letter = 'F' THEN 'Mental/behavioral'
           WHEN letter = 'G' THEN 'Nervous system'
           WHEN letter = 'H' THEN if(number <= 59, 'Eye', 'Ear')
           WHEN letter = 'I' THEN 'Circulatory'
           WHEN letter = 'J' THEN 'Respiratory'
           WHEN letter = 'K' THEN 'Digestive'
           WHEN letter = 'L' THEN 'Skin'
           WHEN letter = 'M' THEN 'Musculoskeletal'
           WHEN letter = 'N' THEN 'Genitourinary'
           WHEN letter = 'O' THEN 'Pregnancy/childbirth'
           WHEN letter = 'P' THEN 'Perinatal'
           WHEN letter = 'Q' THEN 'Congenital'
           WHEN letter = 'R' THEN 'Symptoms/signs'
           WHEN letter IN ('S', 'T') THEN 'Injury/poisoning'
           WHEN letter IN ('V', 'W', 'X', 'Y') THEN 'External causes'
           WHEN letter = 'Z' THEN 'Health services'
           ELSE 'unknown'
       END AS chapter
FROM cleaned_diagnoses
