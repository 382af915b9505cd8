-- Negatives once, positives k times, id carried last.
WITH prepared AS (SELECT Attrition_Flag, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status,
         Income_Category, Card_Category, Months_On_Book, Total_Relationship_Count,
         Months_Inactive_12_mon, Contacts_Count_12_mon, Credit_Limit, Total_Revolving_Bal,
         Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Trans_Ct,
         Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio,
         CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target, CLIENTNUM FROM holders),
factor AS (SELECT greatest(1, count(*) FILTER (WHERE target = 0) // count(*) FILTER (WHERE target = 1)) AS k
           FROM prepared)
SELECT * FROM prepared WHERE target = 0
UNION ALL
SELECT * EXCLUDE (copy_no) FROM (
  SELECT prepared.*, unnest(range(factor.k)) AS copy_no
  FROM prepared CROSS JOIN factor WHERE prepared.target = 1)
