SELECT campaign_id, sum(if(action_type = 'link_click', value, 0)) AS link_clicks,
    sum(if(action_type = 'post_engagement', value, 0)) AS post_engagements,
    sum(if(action_type = 'page_engagement', value, 0)) AS page_engagements,
    sum(if(action_type = 'video_view', value, 0)) AS video_views
FROM elements
WHERE source = 'insights_campaign' AND measure = 'actions' AND date >= '2025-03-06'
GROUP BY ALL
ORDER BY link_clicks DESC
