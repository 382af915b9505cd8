-- The snapshot without the id and the two trailing score columns.
SELECT * EXCLUDE (CLIENTNUM, Legacy_Score_A, Legacy_Score_B) FROM holders
