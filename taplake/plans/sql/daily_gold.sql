-- The gold counts of a daily job on empty storage, without the load time.
-- uses: daily_silver
SELECT brewery_type, country, state, city, count(*)::INT AS breweries_count
FROM daily_silver
GROUP BY ALL
