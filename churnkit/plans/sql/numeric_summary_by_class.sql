-- Count, mean, sample stddev, min and max per numeric column and target.
WITH prepared AS (SELECT Attrition_Flag, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status,
         Income_Category, Card_Category, Months_On_Book, Total_Relationship_Count,
         Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal,
         Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct,
         Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio,
         CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target FROM holders),
long AS (
  SELECT 'Customer_Age' AS column_name, target, CAST(Customer_Age AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Dependent_count' AS column_name, target, CAST(Dependent_count AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Months_On_Book' AS column_name, target, CAST(Months_On_Book AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Relationship_Count' AS column_name, target, CAST(Total_Relationship_Count AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Months_Inactive_12_mon' AS column_name, target, CAST(Months_Inactive_12_mon AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Contacts_Count_12_mon' AS column_name, target, CAST(Contacts_Count_12_mon AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Credit_Limit' AS column_name, target, CAST(Credit_Limit AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Revolving_Bal' AS column_name, target, CAST(Total_Revolving_Bal AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Avg_Open_To_Buy' AS column_name, target, CAST(Avg_Open_To_Buy AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Amt_Chng_Q4_Q1' AS column_name, target, CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Trans_Amt' AS column_name, target, CAST(Total_Trans_Amt AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Trans_Ct' AS column_name, target, CAST(Total_Trans_Ct AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Total_Ct_Chng_Q4_Q1' AS column_name, target, CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT 'Avg_Utilization_Ratio' AS column_name, target, CAST(Avg_Utilization_Ratio AS DOUBLE) AS value FROM prepared)
SELECT column_name, target, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS stddev,
       min(value) AS min, max(value) AS max
FROM long GROUP BY column_name, target
