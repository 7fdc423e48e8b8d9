SELECT segment AS region, conversion_type,
    sum(conversion_count)::BIGINT AS total_count, avg(conversion_count) AS mean_count,
    sum(conversion_value) AS total_value, avg(conversion_value) AS mean_value
FROM pairs
GROUP BY ALL
