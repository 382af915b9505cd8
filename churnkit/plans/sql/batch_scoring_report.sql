-- Per batch: distinct, scorable and flagged requests, arrival range.
WITH rows_in AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM score_requests),
num_long AS (SELECT rid, name, v FROM (SELECT rid, CAST(Customer_Age AS DOUBLE) AS Customer_Age, CAST(Dependent_count AS DOUBLE) AS Dependent_count, CAST(Total_Relationship_Count AS DOUBLE) AS Total_Relationship_Count, CAST(Months_Inactive_12_mon AS DOUBLE) AS Months_Inactive_12_mon, CAST(Contacts_Count_12_mon AS DOUBLE) AS Contacts_Count_12_mon, CAST(Avg_Open_To_Buy AS DOUBLE) AS Avg_Open_To_Buy, CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) AS Total_Amt_Chng_Q4_Q1, CAST(Total_Trans_Amt AS DOUBLE) AS Total_Trans_Amt, CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) AS Total_Ct_Chng_Q4_Q1, CAST(Avg_Utilization_Ratio AS DOUBLE) AS Avg_Utilization_Ratio FROM rows_in)
             UNPIVOT INCLUDE NULLS (v FOR name IN (Customer_Age, Dependent_count, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio))),
cat_long AS (SELECT rid, name, v FROM (SELECT rid, Gender, Education_Level, Marital_Status, Income_Category, Card_Category FROM rows_in)
             UNPIVOT INCLUDE NULLS (v FOR name IN (Gender, Education_Level, Marital_Status, Income_Category, Card_Category))),
problems AS (
  SELECT rid, name AS column_name, CASE WHEN v IS NULL THEN 'null' ELSE 'nan' END AS problem,
         CASE WHEN v IS NOT NULL THEN 'NaN' END AS value
  FROM num_long WHERE v IS NULL OR isnan(v)
  UNION ALL
  SELECT rid, name, CASE WHEN v IS NULL THEN 'null' ELSE 'unseen' END, v
  FROM cat_long c
  WHERE v IS NULL OR NOT EXISTS (SELECT 1 FROM model_terms t WHERE t.term_kind = 'category'
                                 AND t.column_name = c.name AND t.category_value = c.v)),
contributions AS (
  SELECT n.rid, t.coefficient * CASE WHEN t.max_value = t.min_value THEN 0.5
                                     ELSE (n.v - t.min_value) / (t.max_value - t.min_value) END AS c
  FROM num_long n JOIN model_terms t ON t.term_kind = 'numeric' AND t.selected AND t.column_name = n.name
  UNION ALL
  SELECT k.rid, t.coefficient * CASE WHEN t.max_value = t.min_value THEN 0.5
                                     ELSE ((CASE WHEN k.v = t.category_value THEN 1.0 ELSE 0.0 END) - t.min_value)
                                          / (t.max_value - t.min_value) END
  FROM cat_long k JOIN model_terms t ON t.term_kind = 'category' AND t.selected AND t.column_name = k.name),
margins AS (
  SELECT rid, (SELECT sum(coefficient) FROM model_terms WHERE term_kind = 'intercept') + coalesce(sum(c), 0) AS margin
  FROM rows_in LEFT JOIN contributions USING (rid) GROUP BY rid),
all_scored AS (
  SELECT r.*, rid NOT IN (SELECT rid FROM problems) AS scorable,
         CASE WHEN rid NOT IN (SELECT rid FROM problems) THEN m.margin END AS margin
  FROM rows_in r JOIN margins m USING (rid)),
with_probability AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability FROM all_scored),
scored_all AS (SELECT *, CAST(CASE WHEN probability > 0.5 THEN 1.0 WHEN probability IS NOT NULL THEN 0.0 END AS DOUBLE)
                         AS prediction FROM with_probability),
scored AS (SELECT * FROM scored_all WHERE scorable)
SELECT batch_id, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE scorable) AS scorable,
       count(DISTINCT request_id) FILTER (WHERE prediction = 1.0) AS flagged,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM scored_all GROUP BY batch_id
