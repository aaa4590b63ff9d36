-- Each country's five leading cities, ties kept.
-- uses: distinct_silver
SELECT country, state, city, count(*) AS breweries,
       (rank() OVER (PARTITION BY country ORDER BY count(*) DESC))::INT AS city_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM distinct_silver
WHERE country <> '' AND city <> ''
GROUP BY country, state, city
QUALIFY city_rank <= 5
