-- The song catalogue as delivered.
SELECT * EXCLUDE (line_id) FROM ${delivered_songs}
