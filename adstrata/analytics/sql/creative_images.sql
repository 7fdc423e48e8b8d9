SELECT creative_id, image_hash, image_id, image_permalink_url, image_url_128 FROM creative_details
