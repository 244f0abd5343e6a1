SELECT *, (SELECT count(*) FROM staged_offers WHERE source = a.source AND ds = a.ds) AS n_rows
FROM ${first_arrivals} a
WHERE ds <= high_water_mark
