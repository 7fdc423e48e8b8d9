-- The type:figure pairs of the standing rows.
SELECT *, split_part(piece, ':', 1) AS conversion_type,
    if(measure = 'conversions',
        try_cast(regexp_extract(split_part(piece, ':', 2), '^ *[+-]?\d+ *$') AS BIGINT),
        NULL) AS conversion_count,
    if(measure = 'conversion_values', nullif(nullif(try_cast(regexp_extract(
        split_part(piece, ':', 2), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
    ) AS DOUBLE), 'inf'), '-inf'), NULL) AS conversion_value
FROM (SELECT *, unnest(string_split(list, ',')) AS piece FROM lists WHERE is_pairs)
WHERE restated_by IS NULL AND contains(piece, ':')
