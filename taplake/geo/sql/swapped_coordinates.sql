-- The listings that lie near their state's centre only with their coordinates exchanged.
-- uses: silver_current
WITH points AS (
    SELECT DISTINCT listing.id, listing.country, listing.state,
           try_cast(trim(replace(raw.latitude, ',', '.')) AS FLOAT)::DOUBLE AS north,
           try_cast(trim(replace(raw.longitude, ',', '.')) AS FLOAT)::DOUBLE AS east
    FROM silver_current listing JOIN bronze_records raw USING (record_id)
    WHERE isfinite(north) AND isfinite(east) AND north <> 0 AND east <> 0
), centres AS (
    SELECT country, state, quantile_disc(north, 0.5) AS mid_north, quantile_disc(east, 0.5) AS mid_east
    FROM points
    WHERE abs(north) <= 90 AND abs(east) <= 180
    GROUP BY ALL
    HAVING count(*) >= 5
), measured AS (
    SELECT *,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(north - mid_north) / 2) ** 2
               + cos(radians(north)) * cos(radians(mid_north)) * sin(radians(east - mid_east) / 2) ** 2))) AS given_km,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(east - mid_north) / 2) ** 2
               + cos(radians(east)) * cos(radians(mid_north)) * sin(radians(north - mid_east) / 2) ** 2)))
               AS distance_km
    FROM points JOIN centres USING (country, state)
)
SELECT id, country, state, east AS latitude, north AS longitude, distance_km
FROM measured
WHERE abs(east) <= 90 AND abs(north) <= 180 AND distance_km <= 500 AND (abs(north) > 90 OR given_km > 500)
