SELECT date, campaign_name, spend AS cost, clicks, impressions, reach, frequency
FROM standing
WHERE source = 'insights_campaign' AND date >= '2024-06-06'
ORDER BY date DESC, cost DESC
