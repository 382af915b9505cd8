-- Count, mean, sample stddev, min, discrete quartiles and max per numeric column.
WITH long AS (
  SELECT 'Customer_Age' AS column_name, CAST(Customer_Age AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Dependent_count' AS column_name, CAST(Dependent_count AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Months_On_Book' AS column_name, CAST(Months_On_Book AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Relationship_Count' AS column_name, CAST(Total_Relationship_Count AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Months_Inactive_12_mon' AS column_name, CAST(Months_Inactive_12_mon AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Contacts_Count_12_mon' AS column_name, CAST(Contacts_Count_12_mon AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Credit_Limit' AS column_name, CAST(Credit_Limit AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Revolving_Bal' AS column_name, CAST(Total_Revolving_Bal AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Avg_Open_To_Buy' AS column_name, CAST(Avg_Open_To_Buy AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Amt_Chng_Q4_Q1' AS column_name, CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Trans_Amt' AS column_name, CAST(Total_Trans_Amt AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Trans_Ct' AS column_name, CAST(Total_Trans_Ct AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Total_Ct_Chng_Q4_Q1' AS column_name, CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) AS value FROM holders
  UNION ALL SELECT 'Avg_Utilization_Ratio' AS column_name, CAST(Avg_Utilization_Ratio AS DOUBLE) AS value FROM holders),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
cum AS (SELECT column_name, value,
               sum(n) OVER (PARTITION BY column_name ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
               sum(n) OVER (PARTITION BY column_name) AS total
        FROM counts),
quart AS (SELECT column_name,
                 min(value) FILTER (WHERE cum * 100 >= total * 25) AS p25,
                 min(value) FILTER (WHERE cum * 100 >= total * 50) AS p50,
                 min(value) FILTER (WHERE cum * 100 >= total * 75) AS p75
          FROM cum GROUP BY column_name),
moments AS (SELECT column_name, count(value) AS count, avg(value) AS mean,
                   CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS stddev,
                   min(value) AS min, max(value) AS max
            FROM long GROUP BY column_name)
SELECT m.column_name, m.count, m.mean, m.stddev, m.min, q.p25, q.p50, q.p75, m.max
FROM moments m LEFT JOIN quart q USING (column_name)
