SELECT DISTINCT * FROM medication_values
