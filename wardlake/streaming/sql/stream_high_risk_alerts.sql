SELECT * FROM risk_cohort
