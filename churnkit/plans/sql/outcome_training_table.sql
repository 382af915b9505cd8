-- Past requests with the outcome of the customer's next export; customers who had already left are left out.
WITH exports AS (SELECT DISTINCT ON (CLIENTNUM, exported_at) CLIENTNUM, exported_at,
                        CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target FROM holder_exports),
asked AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
before AS (SELECT request_id, max(exported_at) AS known_at, arg_max(target, exported_at) AS known
           FROM asked JOIN exports USING (CLIENTNUM) WHERE exported_at <= snapshot_at GROUP BY request_id),
after AS (SELECT request_id, min(exported_at) AS outcome_at, arg_min(target, exported_at) AS target
          FROM asked JOIN exports USING (CLIENTNUM) WHERE exported_at > snapshot_at GROUP BY request_id)
SELECT request_id, CLIENTNUM, snapshot_at, Customer_Age, Gender, Dependent_count, Education_Level, Marital_Status, Income_Category,
       Card_Category, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1,
       Total_Trans_Amt, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio, known_at, outcome_at, target
FROM asked JOIN after USING (request_id) LEFT JOIN before USING (request_id)
WHERE coalesce(known, 0) = 0
