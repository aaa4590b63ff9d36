-- Listings, mean position and commonest type per map cell at three zoom levels.
-- uses: located_listings
WITH placed AS (
    SELECT *, floor(latitude / cell_degrees)::INT AS cell_y, floor(longitude / cell_degrees)::INT AS cell_x,
           count(brewery_type) OVER (PARTITION BY cell_degrees, cell_y, cell_x, brewery_type) AS of_type
    FROM (SELECT *, unnest([8, 1, 0.125])::DOUBLE AS cell_degrees FROM located_listings)
)
SELECT cell_degrees, cell_y, cell_x, count(*) AS listings, avg(latitude) AS mean_latitude,
       avg(longitude) AS mean_longitude, first(brewery_type ORDER BY of_type DESC, brewery_type) AS top_type
FROM placed
GROUP BY ALL
