-- Types the 14 text fields of `untyped`, whose `flaw` is any problem found before.
WITH numbers AS (
    SELECT *,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
           if(regexp_full_match(no_rooms, '[+-]?\d+'), try_cast(no_rooms AS INTEGER), NULL)
               AS rooms,
           if(regexp_full_match(price, number), try_cast(price AS DECIMAL(10, 2)), NULL) AS money,
           if(regexp_full_match(area, number), try_cast(area AS FLOAT), NULL) AS size
    FROM untyped
)
SELECT * EXCLUDE (flaw, number, rooms, money, size)
         REPLACE (rooms AS no_rooms, money AS price, size AS area),
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN no_rooms IS NOT NULL AND rooms IS NULL THEN 'no_rooms'
            WHEN price IS NOT NULL AND money IS NULL THEN 'price'
            WHEN area IS NOT NULL AND isfinite(size) IS NOT TRUE THEN 'area' END AS problem
FROM numbers
