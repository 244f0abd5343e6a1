WITH shares AS (
    SELECT city, offer_source, count(*) AS n_offers,
           n_offers / sum(n_offers) OVER (PARTITION BY city) AS share,
           rank() OVER (PARTITION BY city ORDER BY n_offers DESC)::INTEGER AS city_rank
    FROM ${latest_versions}
    WHERE city IS NOT NULL AND offer_source IS NOT NULL
    GROUP BY city, offer_source
)
SELECT *, sum(share * share) OVER (PARTITION BY city) AS concentration FROM shares
