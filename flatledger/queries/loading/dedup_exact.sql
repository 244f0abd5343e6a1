SELECT DISTINCT ds, source,
       nullif(COLUMNS(* EXCLUDE (ds, source, no_rooms, price, area, offer_source)), '') AS '\0',
       no_rooms, price, area, nullif(offer_source, '') AS offer_source
FROM staged_offers
