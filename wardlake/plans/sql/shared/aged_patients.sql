SELECT *, (DATE '2026-01-01' - date_of_birth) / 365.25::DOUBLE AS age FROM unify_patients
