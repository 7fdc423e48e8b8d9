-- One row per valid insight row and list column that is not null.
SELECT *, has_pairs AND measure LIKE 'conversion%' AS is_pairs
FROM valid_rows
UNPIVOT (list FOR measure IN (actions, action_values, conversions, conversion_values))
