SELECT DISTINCT * FROM note_values
