SELECT listing_url,
       CASE WHEN contains(listing_url, 'wynajem') THEN 'rent'
            WHEN contains(listing_url, 'sprzedaz/mieszkanie') THEN 'sell'
            WHEN contains(listing_url, 'sprzedaz/nowe-mieszkanie') THEN 'sell_new' END AS offer_type
FROM ${seed_scan}
WHERE offer_type IS NOT NULL
