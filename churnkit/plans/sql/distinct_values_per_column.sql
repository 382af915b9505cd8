-- Exact distinct non-null values per trimmed column.
  SELECT 'Attrition_Flag' AS column_name, count(DISTINCT Attrition_Flag) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Customer_Age' AS column_name, count(DISTINCT Customer_Age) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Gender' AS column_name, count(DISTINCT Gender) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Dependent_count' AS column_name, count(DISTINCT Dependent_count) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Education_Level' AS column_name, count(DISTINCT Education_Level) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Marital_Status' AS column_name, count(DISTINCT Marital_Status) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Income_Category' AS column_name, count(DISTINCT Income_Category) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Card_Category' AS column_name, count(DISTINCT Card_Category) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Months_On_Book' AS column_name, count(DISTINCT Months_On_Book) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Relationship_Count' AS column_name, count(DISTINCT Total_Relationship_Count) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Months_Inactive_12_mon' AS column_name, count(DISTINCT Months_Inactive_12_mon) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Contacts_Count_12_mon' AS column_name, count(DISTINCT Contacts_Count_12_mon) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Credit_Limit' AS column_name, count(DISTINCT Credit_Limit) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Revolving_Bal' AS column_name, count(DISTINCT Total_Revolving_Bal) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Avg_Open_To_Buy' AS column_name, count(DISTINCT Avg_Open_To_Buy) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Amt_Chng_Q4_Q1' AS column_name, count(DISTINCT Total_Amt_Chng_Q4_Q1) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Trans_Amt' AS column_name, count(DISTINCT Total_Trans_Amt) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Trans_Ct' AS column_name, count(DISTINCT Total_Trans_Ct) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Ct_Chng_Q4_Q1' AS column_name, count(DISTINCT Total_Ct_Chng_Q4_Q1) AS distinct_values, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Avg_Utilization_Ratio' AS column_name, count(DISTINCT Avg_Utilization_Ratio) AS distinct_values, count(*) AS rows FROM holders
