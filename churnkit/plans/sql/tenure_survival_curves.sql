-- Kaplan-Meier curves of the latest snapshot rows, for every category and for all customers.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CLIENTNUM ORDER BY exported_at DESC) AS place FROM holder_exports)
                WHERE place = 1 AND Months_On_Book IS NOT NULL),
long AS (
  SELECT 'all' AS column_name, NULL AS value, Months_On_Book AS month, Attrition_Flag FROM latest
  UNION ALL SELECT 'Gender', Gender, Months_On_Book, Attrition_Flag FROM latest
  UNION ALL SELECT 'Education_Level', Education_Level, Months_On_Book, Attrition_Flag FROM latest
  UNION ALL SELECT 'Marital_Status', Marital_Status, Months_On_Book, Attrition_Flag FROM latest
  UNION ALL SELECT 'Income_Category', Income_Category, Months_On_Book, Attrition_Flag FROM latest
  UNION ALL SELECT 'Card_Category', Card_Category, Months_On_Book, Attrition_Flag FROM latest),
counts AS (SELECT column_name, value, month, count(*) AS ended,
                  count(*) FILTER (Attrition_Flag IS DISTINCT FROM 'Existing Customer') AS left_rows FROM long GROUP BY ALL),
risk AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY column_name, value ORDER BY month DESC) AS BIGINT) AS at_risk FROM counts),
months AS (SELECT * FROM risk WHERE left_rows > 0),
curves AS (SELECT a.column_name, a.value, a.month, a.at_risk, a.left_rows, product(1 - b.left_rows / b.at_risk) AS survival,
                  sum(b.left_rows / (b.at_risk * nullif(b.at_risk - b.left_rows, 0))) AS spread
           FROM months a JOIN months b ON a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value AND b.month <= a.month
           GROUP BY ALL)
SELECT column_name, value, month, at_risk, left_rows, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM curves
