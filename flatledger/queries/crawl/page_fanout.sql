WITH wanted AS (
    SELECT *, unnest(generate_series(1, page_count))::INTEGER AS page_idx FROM ${page_count}
)
SELECT source, ds, listing_url, page_idx, page_count,
       listing_url || if(contains(listing_url, '?'), '&', '?') || 'nrAdsPerPage=72'
           || if(page_idx > 1, '&page=' || page_idx, '') AS request_url,
       EXISTS (
           FROM listing_pages p
           WHERE (p.source, p.ds, p.listing_url, p.page_idx)
               = (w.source, w.ds, w.listing_url, w.page_idx)
             AND p.html IS NOT NULL
       ) AS is_stored
FROM wanted w
