-- One row per object with a scalar action_type in a well-formed JSON array.
WITH entries AS (
    SELECT *, unnest(json_extract(if(json_valid(list), list, '[]'), '$[*]')) AS entry
    FROM lists
    WHERE NOT is_pairs
), members AS (
    SELECT * EXCLUDE (clicks, impressions, reach, spend, frequency),
        entry ->> 'action_type' AS action_type, entry ->> 'value' AS text_value,
        entry ->> 'inline' AS text_inline, entry ->> '7d_click' AS text__7_d_click,
        entry ->> '1d_view' AS text__1_d_view
    FROM entries
    WHERE json_type(entry, '$.action_type') NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
SELECT *, nullif(nullif(try_cast(regexp_extract(
    COLUMNS('^text_(.*)'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
) AS DOUBLE), 'inf'), '-inf') AS '\1'
FROM members
