-- Each creative's last snapshot, with its first link and the newest image of its hash.
WITH images AS (
    SELECT DISTINCT ON (string_split(id, ':')[2]) string_split(id, ':')[2] AS image_hash,
        id AS image_id, permalink_url AS image_permalink_url, url_128 AS image_url_128
    FROM adimages
    ORDER BY updated_time DESC, _time_extracted DESC, COLUMNS(*) DESC
), linked AS (
    SELECT id AS creative_id, name AS creative_name, object_type, image_hash, image_url,
        effective_object_story_id AS post_id, body AS post_body,
        if(try(json_type(asset_feed_spec_link_urls, '$[0].website_url')) = 'VARCHAR',
            try(asset_feed_spec_link_urls ->> '$[0].website_url'), NULL) AS website_url
    FROM last_snapshots
    WHERE entity = 'creatives'
), tagged AS (
    SELECT *, [
        piece[14:]
        FOR piece IN string_split(regexp_extract(website_url, '^[^?#]*\?([^#]*)', 1), '&')
        IF starts_with(piece, 'utm_campaign=')
    ][1] AS encoded
    FROM linked
)
SELECT *, if(regexp_full_match(encoded, '([^%]|%[[:xdigit:]]{2})*'),
    try(url_decode(replace(encoded, '+', ' '))), NULL) AS utm_campaign
FROM tagged LEFT JOIN images USING (image_hash)
