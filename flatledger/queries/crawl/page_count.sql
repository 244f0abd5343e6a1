SELECT source, ds, listing_url,
       try_cast(regexp_extract(html, '"page_count":"([0-9]+)"', 1) AS INTEGER) AS page_count
FROM listing_pages
WHERE page_idx = 1 AND page_count IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, ds, listing_url ORDER BY fetched_at DESC, page_id DESC) = 1
