-- Rows, churned rows and churn rate per categorical column and value.
WITH prepared AS (SELECT Attrition_Flag, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status,
         Income_Category, Card_Category, Months_On_Book, Total_Relationship_Count,
         Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal,
         Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct,
         Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio,
         CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target FROM holders),
long AS (
  SELECT 'Gender' AS column_name, Gender AS value, target FROM prepared
  UNION ALL SELECT 'Education_Level', Education_Level, target FROM prepared
  UNION ALL SELECT 'Marital_Status', Marital_Status, target FROM prepared
  UNION ALL SELECT 'Income_Category', Income_Category, target FROM prepared
  UNION ALL SELECT 'Card_Category', Card_Category, target FROM prepared)
SELECT column_name, value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS churned,
       count(*) FILTER (WHERE target = 1) / count(*) AS churn_rate
FROM long GROUP BY column_name, value
