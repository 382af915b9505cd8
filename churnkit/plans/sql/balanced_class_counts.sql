-- Rows per class after oversampling: n0 and k * n1.
WITH prepared AS (SELECT Attrition_Flag, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status,
         Income_Category, Card_Category, Months_On_Book, Total_Relationship_Count,
         Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal,
         Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct,
         Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio,
         CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target FROM holders),
sizes AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1 FROM prepared)
SELECT CAST(0 AS INTEGER) AS target, n0 AS count FROM sizes WHERE n0 > 0
UNION ALL
SELECT CAST(1 AS INTEGER) AS target, greatest(1, n0 // n1) * n1 AS count FROM sizes WHERE n1 > 0
