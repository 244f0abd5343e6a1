SELECT listing_url,
       left(regexp_replace(listing_url,
            '^https://[^/]+/(wynajem/mieszkanie|sprzedaz/mieszkanie|sprzedaz/nowe-mieszkanie)/',
            ''), -1) AS slug
FROM ${seed_scan}
