-- Pairs with signed r above 0.6, ranked strongest first.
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
  GROUP BY a.name, b.name)
SELECT col_a, col_b, r, CAST(row_number() OVER (ORDER BY r DESC, col_a, col_b) AS INTEGER) AS rank
FROM pairs WHERE r > 0.6
