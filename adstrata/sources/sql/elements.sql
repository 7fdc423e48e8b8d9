-- The array elements of the standing rows.
SELECT * FROM valid_elements WHERE restated_by IS NULL
