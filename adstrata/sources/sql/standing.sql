-- The valid insight rows that no later run restates.
SELECT * FROM valid_rows WHERE restated_by IS NULL
