-- The ten largest gold groups and the total of all.
-- uses: gold_ranked_export
SELECT row_index::INT AS row_index, brewery_type, country, state, city, breweries_count,
       (SELECT count(*) FROM distinct_silver) AS total_breweries
FROM gold_ranked_export
WHERE row_index < 10
