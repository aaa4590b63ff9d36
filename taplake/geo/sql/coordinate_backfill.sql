-- The median position of its city or state for each listing that is not located.
-- uses: located_listings
WITH cities AS (
    SELECT country, state, city, quantile_disc(latitude, 0.5) AS north, quantile_disc(longitude, 0.5) AS east,
           count(*) AS points
    FROM located_listings WHERE state <> '' AND city <> '' GROUP BY ALL
), states AS (
    SELECT country, state, quantile_disc(latitude, 0.5) AS north, quantile_disc(longitude, 0.5) AS east,
           count(*) AS points
    FROM located_listings WHERE state <> '' GROUP BY ALL
)
SELECT id, CASE WHEN cities.points > 0 THEN 'city' WHEN states.points > 0 THEN 'state' ELSE 'none' END AS basis,
       coalesce(cities.north, states.north) AS latitude, coalesce(cities.east, states.east) AS longitude,
       coalesce(cities.points, states.points, 0) AS support
FROM silver_current ANTI JOIN located_listings USING (id)
LEFT JOIN cities USING (country, state, city)
LEFT JOIN states USING (country, state)
