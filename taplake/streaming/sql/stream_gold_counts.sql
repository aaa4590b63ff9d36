-- The streamed gold counts end up as the batch counts.
-- uses: brewery_counts
SELECT * FROM brewery_counts
