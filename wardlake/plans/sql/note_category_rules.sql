SELECT note_id, note_category, standard_category FROM categorized_notes
