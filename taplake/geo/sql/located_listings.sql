-- The listings whose coordinates are both neither null nor zero.
-- uses: silver_current
SELECT * FROM silver_current WHERE latitude <> 0 AND longitude <> 0
