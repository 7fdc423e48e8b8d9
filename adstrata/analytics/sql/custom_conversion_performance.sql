WITH used AS (
    SELECT action_type[length('offsite_conversion.custom.') + 1:] AS id, measure, value, ad_id, date
    FROM elements
    WHERE source = 'insights_ad' AND measure IN ('conversions', 'conversion_values')
        AND starts_with(action_type, 'offsite_conversion.custom.')
)
SELECT id AS conversion_id, entity IS NOT NULL AS is_defined, name, account_id,
    sum(value) FILTER (measure = 'conversions') AS conversions,
    sum(value) FILTER (measure = 'conversion_values') AS conversion_value,
    count(DISTINCT ad_id) AS ad_count, max(date) AS last_date
FROM used FULL JOIN (SELECT * FROM last_snapshots WHERE entity = 'customconversions') USING (id)
GROUP BY ALL
