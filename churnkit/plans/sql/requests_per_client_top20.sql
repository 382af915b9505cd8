-- The twenty customers with most distinct requests, share and rank.
WITH per_client AS (SELECT CLIENTNUM, count(DISTINCT request_id) AS requests FROM score_requests GROUP BY CLIENTNUM),
total AS (SELECT count(DISTINCT request_id) AS n FROM score_requests)
SELECT CLIENTNUM, requests, CAST(requests AS DOUBLE) / total.n AS share,
       CAST(row_number() OVER (ORDER BY requests DESC, CLIENTNUM) AS INTEGER) AS rank
FROM per_client CROSS JOIN total
ORDER BY requests DESC, CLIENTNUM LIMIT 20
