SELECT creative_id, website_url, utm_campaign FROM creative_details
