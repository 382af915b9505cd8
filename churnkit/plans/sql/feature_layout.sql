-- Slot order: kept numeric columns, then indicator blocks in column order.
WITH prepared AS (SELECT Attrition_Flag, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status,
         Income_Category, Card_Category, Months_On_Book, Total_Relationship_Count,
         Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal,
         Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct,
         Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio,
         CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target, CLIENTNUM FROM holders),
factor AS (SELECT greatest(1, count(*) FILTER (WHERE target = 0) // count(*) FILTER (WHERE target = 1)) AS k
           FROM prepared),
balanced AS (
  SELECT * FROM prepared WHERE target = 0
  UNION ALL
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT prepared.*, unnest(range(factor.k)) AS copy_no
    FROM prepared CROSS JOIN factor WHERE prepared.target = 1)),
numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS rid,
         CAST(coalesce(Customer_Age, 0) AS DOUBLE) AS Customer_Age,
         CAST(coalesce(Dependent_count, 0) AS DOUBLE) AS Dependent_count,
         CAST(coalesce(Months_On_Book, 0) AS DOUBLE) AS Months_On_Book,
         CAST(coalesce(Total_Relationship_Count, 0) AS DOUBLE) AS Total_Relationship_Count,
         CAST(coalesce(Months_Inactive_12_mon, 0) AS DOUBLE) AS Months_Inactive_12_mon,
         CAST(coalesce(Contacts_Count_12_mon, 0) AS DOUBLE) AS Contacts_Count_12_mon,
         CAST(coalesce(Credit_Limit, 0) AS DOUBLE) AS Credit_Limit,
         CAST(coalesce(Total_Revolving_Bal, 0) AS DOUBLE) AS Total_Revolving_Bal,
         CAST(coalesce(Avg_Open_To_Buy, 0) AS DOUBLE) AS Avg_Open_To_Buy,
         CAST(coalesce(Total_Amt_Chng_Q4_Q1, 0) AS DOUBLE) AS Total_Amt_Chng_Q4_Q1,
         CAST(coalesce(Total_Trans_Amt, 0) AS DOUBLE) AS Total_Trans_Amt,
         CAST(coalesce(Total_Trans_Ct, 0) AS DOUBLE) AS Total_Trans_Ct,
         CAST(coalesce(Total_Ct_Chng_Q4_Q1, 0) AS DOUBLE) AS Total_Ct_Chng_Q4_Q1,
         CAST(coalesce(Avg_Utilization_Ratio, 0) AS DOUBLE) AS Avg_Utilization_Ratio
  FROM balanced),
long AS (SELECT rid, name, v FROM numbered UNPIVOT (v FOR name IN (Customer_Age, Dependent_count, Months_On_Book, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio))),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b,
         CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
              THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
  FROM long a JOIN long b ON a.rid = b.rid AND a.name < b.name
  GROUP BY a.name, b.name),
numeric_columns(column_name, ord) AS (VALUES
  ('Customer_Age', 0),
  ('Dependent_count', 1),
  ('Months_On_Book', 2),
  ('Total_Relationship_Count', 3),
  ('Months_Inactive_12_mon', 4),
  ('Contacts_Count_12_mon', 5),
  ('Credit_Limit', 6),
  ('Total_Revolving_Bal', 7),
  ('Avg_Open_To_Buy', 8),
  ('Total_Amt_Chng_Q4_Q1', 9),
  ('Total_Trans_Amt', 10),
  ('Total_Trans_Ct', 11),
  ('Total_Ct_Chng_Q4_Q1', 12),
  ('Avg_Utilization_Ratio', 13)),
kept AS (SELECT column_name, ord FROM numeric_columns
         WHERE column_name NOT IN (SELECT col_b FROM pairs WHERE r > 0.6)),
kept_columns AS (SELECT column_name, CAST(row_number() OVER (ORDER BY ord) - 1 AS INTEGER) AS position FROM kept),
raw AS MATERIALIZED (SELECT row_number() OVER () AS fid, * FROM balanced),
raw_long AS (SELECT fid, name, v FROM (SELECT fid, CAST(Customer_Age AS DOUBLE) AS Customer_Age,
         CAST(Dependent_count AS DOUBLE) AS Dependent_count,
         CAST(Months_On_Book AS DOUBLE) AS Months_On_Book,
         CAST(Total_Relationship_Count AS DOUBLE) AS Total_Relationship_Count,
         CAST(Months_Inactive_12_mon AS DOUBLE) AS Months_Inactive_12_mon,
         CAST(Contacts_Count_12_mon AS DOUBLE) AS Contacts_Count_12_mon,
         CAST(Credit_Limit AS DOUBLE) AS Credit_Limit,
         CAST(Total_Revolving_Bal AS DOUBLE) AS Total_Revolving_Bal,
         CAST(Avg_Open_To_Buy AS DOUBLE) AS Avg_Open_To_Buy,
         CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) AS Total_Amt_Chng_Q4_Q1,
         CAST(Total_Trans_Amt AS DOUBLE) AS Total_Trans_Amt,
         CAST(Total_Trans_Ct AS DOUBLE) AS Total_Trans_Ct,
         CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) AS Total_Ct_Chng_Q4_Q1,
         CAST(Avg_Utilization_Ratio AS DOUBLE) AS Avg_Utilization_Ratio FROM raw)
             UNPIVOT INCLUDE NULLS (v FOR name IN (Customer_Age, Dependent_count, Months_On_Book, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio))),
unusable AS (SELECT DISTINCT fid FROM raw_long JOIN kept_columns ON raw_long.name = kept_columns.column_name
             WHERE v IS NULL OR isnan(v)
             UNION
             SELECT fid FROM raw WHERE Gender IS NULL OR Education_Level IS NULL OR Marital_Status IS NULL OR Income_Category IS NULL OR Card_Category IS NULL),
fit AS MATERIALIZED (SELECT * FROM raw WHERE fid NOT IN (SELECT fid FROM unusable)),
cat_order(column_name, ord) AS (VALUES ('Gender', 0), ('Education_Level', 1), ('Marital_Status', 2), ('Income_Category', 3), ('Card_Category', 4)),
cat_long AS (SELECT fid, name AS column_name, v AS value FROM (SELECT fid, Gender, Education_Level, Marital_Status, Income_Category, Card_Category FROM fit)
             UNPIVOT INCLUDE NULLS (v FOR name IN (Gender, Education_Level, Marital_Status, Income_Category, Card_Category))),
string_index AS (
  SELECT column_name, value, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index
  FROM cat_long GROUP BY column_name, value),
one_hot AS (
  SELECT column_name, value, index,
         CAST(CASE WHEN index < n - 1 THEN index END AS INTEGER) AS position, CAST(n - 1 AS INTEGER) AS width
  FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS n FROM string_index) WHERE n > 1),
block_offsets AS (
  SELECT column_name, (SELECT count(*) FROM kept_columns)
         + coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_slot
  FROM (SELECT DISTINCT column_name, width FROM one_hot) JOIN cat_order USING (column_name)),
layout AS (
  SELECT position AS slot, column_name, CAST(NULL AS VARCHAR) AS category_value, 'numeric' AS kind FROM kept_columns
  UNION ALL
  SELECT CAST(first_slot + position AS INTEGER), column_name, value, 'category'
  FROM one_hot JOIN block_offsets USING (column_name) WHERE position IS NOT NULL),
slot_values AS (
  SELECT f.fid, l.slot, v AS x FROM raw_long f JOIN layout l ON l.kind = 'numeric' AND f.name = l.column_name
  WHERE f.fid IN (SELECT fid FROM fit)
  UNION ALL
  SELECT c.fid, l.slot, CASE WHEN c.value = l.category_value THEN 1.0 ELSE 0.0 END
  FROM cat_long c JOIN layout l ON l.kind = 'category' AND c.column_name = l.column_name),
ranges AS (SELECT slot, CAST(min(x) AS DOUBLE) AS min_value, CAST(max(x) AS DOUBLE) AS max_value
           FROM slot_values GROUP BY slot)
SELECT slot, column_name, category_value, kind FROM layout
