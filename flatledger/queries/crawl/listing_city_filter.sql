SELECT listing_url, slug, offer_type
FROM ${listing_slug} JOIN ${listing_type} USING (listing_url)
WHERE slug IN (SELECT slug FROM crawl_places WHERE is_selected)
