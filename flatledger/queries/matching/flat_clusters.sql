WITH RECURSIVE pairs AS ${duplicate_offers},
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach(offer_source_id, other) AS (
    SELECT offer_source_id, offer_source_id FROM offer_history WHERE offer_source_id IS NOT NULL
    UNION
    SELECT offer_source_id, b FROM reach JOIN links ON a = other
)
SELECT offer_source_id, min(other) AS flat_id, count(*) AS n_offers FROM reach GROUP BY ALL
