-- All gold groups, largest first, with ranks and a running total.
-- uses: brewery_counts
SELECT row_number() OVER ranking - 1 AS row_index, *,
       rank() OVER (ORDER BY breweries_count DESC) AS count_rank,
       (sum(breweries_count) OVER ranking)::BIGINT AS running_total
FROM brewery_counts
WINDOW ranking AS (
    ORDER BY breweries_count DESC, country NULLS LAST, state NULLS LAST, city NULLS LAST, brewery_type NULLS LAST)
