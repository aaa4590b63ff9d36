-- Each located listing's nearest other within 50 km, searched in a band of half a degree.
-- uses: located_listings
WITH distances AS (
    SELECT a.id, b.id AS nearest_id,
           floor(0.5 + 1000 * 2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(a.longitude - b.longitude) / 2) ** 2)))
           )::BIGINT AS distance_m
    FROM located_listings a JOIN located_listings b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE a.id <> b.id
), nearest AS (
    SELECT * FROM distances
    WHERE distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, nearest_id) = 1
)
SELECT id, nearest_id, distance_m FROM located_listings LEFT JOIN nearest USING (id)
