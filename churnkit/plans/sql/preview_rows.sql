-- First ten snapshot rows ordered by every column, nulls first.
SELECT * FROM holders
ORDER BY ALL ASC NULLS FIRST
LIMIT 10
