-- Silver rows per state, with one column per brewery type.
-- uses: distinct_silver
SELECT country, state,
       count(*) FILTER (brewery_type = 'micro') AS micro,
       count(*) FILTER (brewery_type = 'brewpub') AS brewpub,
       count(*) FILTER (brewery_type = 'planning') AS planning,
       count(*) FILTER (brewery_type = 'closed') AS closed,
       count(*) FILTER (brewery_type = 'regional') AS regional,
       count(*) FILTER (brewery_type = 'contract') AS contract,
       count(*) FILTER (brewery_type = 'taproom') AS taproom,
       count(*) FILTER (brewery_type = 'large') AS large,
       count(*) FILTER (brewery_type = 'nano') AS nano,
       count(*) FILTER (brewery_type = 'proprietor') AS proprietor,
       count(*) FILTER (brewery_type = 'bar') AS bar,
       count(*) - (micro + brewpub + planning + closed + regional + contract + taproom + large + nano
                   + proprietor + bar) AS other,
       count(*) AS total
FROM distinct_silver
GROUP BY country, state
