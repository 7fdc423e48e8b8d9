WITH offered AS (
    SELECT id, account_id, actor_id, asset_feed_spec, authorization_category, body,
        call_to_action_type, NULL::VARCHAR AS degrees_of_freedom_spec,
        effective_authorization_category, NULL::VARCHAR AS effective_instagram_media_id,
        effective_object_story_id, enable_direct_install, image_hash, image_url,
        NULL::VARCHAR AS instagram_permalink_url, NULL::VARCHAR AS link_og_id, link_url, name,
        NULL::VARCHAR AS object_id, object_story_id, object_story_spec, object_type, status,
        NULL::VARCHAR AS thumbnail_id, thumbnail_url, title, use_page_actor_override, video_id,
        tenant, fetched AS effective_from
    FROM offers
    WHERE entity = 'creatives'
), opened AS (
    SELECT *, md5(to_json([unpack(COLUMNS(* EXCLUDE effective_from)::VARCHAR)])) AS row_hash
    FROM offered
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY id ORDER BY effective_from)
)
SELECT * EXCLUDE row_hash,
    lead(effective_from) OVER (PARTITION BY id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current, row_hash
FROM opened
