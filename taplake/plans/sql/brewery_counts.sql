-- The number of silver rows per brewery type and place.
-- uses: distinct_silver
SELECT brewery_type, country, state, city, count(*)::INT AS breweries_count
FROM distinct_silver
GROUP BY ALL
