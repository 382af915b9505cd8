-- One row per request.
SELECT DISTINCT * FROM score_requests
