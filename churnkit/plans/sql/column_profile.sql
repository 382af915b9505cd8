-- Type, columns of that type, non-null and total rows per trimmed column.
  SELECT 'Attrition_Flag' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Attrition_Flag) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Customer_Age' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Customer_Age) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Gender' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Gender) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Dependent_count' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Dependent_count) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Education_Level' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Education_Level) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Marital_Status' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Marital_Status) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Income_Category' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Income_Category) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Card_Category' AS column_name, 'string' AS dtype, CAST(6 AS BIGINT) AS columns_of_type, count(Card_Category) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Months_On_Book' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Months_On_Book) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Relationship_Count' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Total_Relationship_Count) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Months_Inactive_12_mon' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Months_Inactive_12_mon) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Contacts_Count_12_mon' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Contacts_Count_12_mon) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Credit_Limit' AS column_name, 'double' AS dtype, CAST(5 AS BIGINT) AS columns_of_type, count(Credit_Limit) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Revolving_Bal' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Total_Revolving_Bal) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Avg_Open_To_Buy' AS column_name, 'double' AS dtype, CAST(5 AS BIGINT) AS columns_of_type, count(Avg_Open_To_Buy) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Amt_Chng_Q4_Q1' AS column_name, 'double' AS dtype, CAST(5 AS BIGINT) AS columns_of_type, count(Total_Amt_Chng_Q4_Q1) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Trans_Amt' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Total_Trans_Amt) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Trans_Ct' AS column_name, 'int' AS dtype, CAST(9 AS BIGINT) AS columns_of_type, count(Total_Trans_Ct) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Total_Ct_Chng_Q4_Q1' AS column_name, 'double' AS dtype, CAST(5 AS BIGINT) AS columns_of_type, count(Total_Ct_Chng_Q4_Q1) AS non_null, count(*) AS rows FROM holders
UNION ALL
  SELECT 'Avg_Utilization_Ratio' AS column_name, 'double' AS dtype, CAST(5 AS BIGINT) AS columns_of_type, count(Avg_Utilization_Ratio) AS non_null, count(*) AS rows FROM holders
