-- The silver rows of three countries.
-- uses: distinct_silver
SELECT * FROM distinct_silver WHERE country IN ('kldmark', 'so teluvia', '042')
