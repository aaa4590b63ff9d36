-- Gold summed at four levels, each group as a share of its parent.
-- uses: distinct_silver
SELECT 'city' AS level, country, state, city, count(*) AS breweries, count(DISTINCT brewery_type) AS types,
       count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS share_of_parent
FROM distinct_silver GROUP BY country, state, city
UNION ALL
SELECT 'state', country, state, NULL, count(*), count(DISTINCT brewery_type),
       count(*) / sum(count(*)) OVER (PARTITION BY country)
FROM distinct_silver GROUP BY country, state
UNION ALL
SELECT 'country', country, NULL, NULL, count(*), count(DISTINCT brewery_type), count(*) / sum(count(*)) OVER ()
FROM distinct_silver GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT brewery_type), NULL
FROM distinct_silver
