SELECT listing_url
FROM ${listing_slug}
WHERE slug IN (SELECT slug FROM crawl_places WHERE is_expandable)
