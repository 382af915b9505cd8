-- Ids on more than one row, with row and distinct-version counts (nulls equal).
WITH versions AS (SELECT *, count(*) AS n FROM holders GROUP BY ALL)
SELECT CLIENTNUM, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM versions GROUP BY CLIENTNUM HAVING sum(n) > 1
