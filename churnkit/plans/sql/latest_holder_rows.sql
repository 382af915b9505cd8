SELECT * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (PARTITION BY CLIENTNUM ORDER BY exported_at DESC) AS place FROM holder_exports)
WHERE place = 1
