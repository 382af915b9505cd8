-- Population stability index of every model input per UTC arrival month of the feed,
-- against the labelled snapshot; empty bins count as a share of 1e-4.
WITH ref_binned AS (
  SELECT CASE WHEN Customer_Age IS NULL THEN 'null' WHEN isnan(CAST(Customer_Age AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Customer_Age AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Customer_Age,
         CASE WHEN Dependent_count IS NULL THEN 'null' WHEN isnan(CAST(Dependent_count AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Dependent_count AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Dependent_count,
         CASE WHEN Total_Relationship_Count IS NULL THEN 'null' WHEN isnan(CAST(Total_Relationship_Count AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Relationship_Count AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Relationship_Count,
         CASE WHEN Months_Inactive_12_mon IS NULL THEN 'null' WHEN isnan(CAST(Months_Inactive_12_mon AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Months_Inactive_12_mon AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Months_Inactive_12_mon,
         CASE WHEN Contacts_Count_12_mon IS NULL THEN 'null' WHEN isnan(CAST(Contacts_Count_12_mon AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Contacts_Count_12_mon AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Contacts_Count_12_mon,
         CASE WHEN Avg_Open_To_Buy IS NULL THEN 'null' WHEN isnan(CAST(Avg_Open_To_Buy AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Avg_Open_To_Buy AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Avg_Open_To_Buy,
         CASE WHEN Total_Amt_Chng_Q4_Q1 IS NULL THEN 'null' WHEN isnan(CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Amt_Chng_Q4_Q1,
         CASE WHEN Total_Trans_Amt IS NULL THEN 'null' WHEN isnan(CAST(Total_Trans_Amt AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Trans_Amt AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Trans_Amt,
         CASE WHEN Total_Ct_Chng_Q4_Q1 IS NULL THEN 'null' WHEN isnan(CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Ct_Chng_Q4_Q1,
         CASE WHEN Avg_Utilization_Ratio IS NULL THEN 'null' WHEN isnan(CAST(Avg_Utilization_Ratio AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Avg_Utilization_Ratio AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Avg_Utilization_Ratio,
         CASE WHEN Gender IS NULL THEN 'null' ELSE Gender END AS Gender,
         CASE WHEN Education_Level IS NULL THEN 'null' ELSE Education_Level END AS Education_Level,
         CASE WHEN Marital_Status IS NULL THEN 'null' ELSE Marital_Status END AS Marital_Status,
         CASE WHEN Income_Category IS NULL THEN 'null' ELSE Income_Category END AS Income_Category,
         CASE WHEN Card_Category IS NULL THEN 'null' ELSE Card_Category END AS Card_Category
  FROM holders),
cur_binned AS (
  SELECT strftime(timezone('UTC', received_at), '%Y-%m') AS month,
         CASE WHEN Customer_Age IS NULL THEN 'null' WHEN isnan(CAST(Customer_Age AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Customer_Age AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Customer_Age')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Customer_Age,
         CASE WHEN Dependent_count IS NULL THEN 'null' WHEN isnan(CAST(Dependent_count AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Dependent_count AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Dependent_count')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Dependent_count,
         CASE WHEN Total_Relationship_Count IS NULL THEN 'null' WHEN isnan(CAST(Total_Relationship_Count AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Relationship_Count AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Relationship_Count')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Relationship_Count,
         CASE WHEN Months_Inactive_12_mon IS NULL THEN 'null' WHEN isnan(CAST(Months_Inactive_12_mon AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Months_Inactive_12_mon AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Months_Inactive_12_mon')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Months_Inactive_12_mon,
         CASE WHEN Contacts_Count_12_mon IS NULL THEN 'null' WHEN isnan(CAST(Contacts_Count_12_mon AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Contacts_Count_12_mon AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Contacts_Count_12_mon')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Contacts_Count_12_mon,
         CASE WHEN Avg_Open_To_Buy IS NULL THEN 'null' WHEN isnan(CAST(Avg_Open_To_Buy AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Avg_Open_To_Buy AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Open_To_Buy')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Avg_Open_To_Buy,
         CASE WHEN Total_Amt_Chng_Q4_Q1 IS NULL THEN 'null' WHEN isnan(CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Amt_Chng_Q4_Q1 AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Amt_Chng_Q4_Q1')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Amt_Chng_Q4_Q1,
         CASE WHEN Total_Trans_Amt IS NULL THEN 'null' WHEN isnan(CAST(Total_Trans_Amt AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Trans_Amt AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Trans_Amt')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Trans_Amt,
         CASE WHEN Total_Ct_Chng_Q4_Q1 IS NULL THEN 'null' WHEN isnan(CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Total_Ct_Chng_Q4_Q1 AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Total_Ct_Chng_Q4_Q1')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Total_Ct_Chng_Q4_Q1,
         CASE WHEN Avg_Utilization_Ratio IS NULL THEN 'null' WHEN isnan(CAST(Avg_Utilization_Ratio AS DOUBLE)) THEN 'nan' WHEN NOT ((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio') > (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) THEN '0' ELSE CAST(least(greatest(CAST(floor((CAST(Avg_Utilization_Ratio AS DOUBLE) - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) / (((SELECT max_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio') - (SELECT min_value FROM model_terms WHERE term_kind = 'numeric' AND column_name = 'Avg_Utilization_Ratio')) / 10)) AS BIGINT), 0), 9) AS VARCHAR) END AS Avg_Utilization_Ratio,
         CASE WHEN Gender IS NULL THEN 'null' ELSE Gender END AS Gender,
         CASE WHEN Education_Level IS NULL THEN 'null' ELSE Education_Level END AS Education_Level,
         CASE WHEN Marital_Status IS NULL THEN 'null' ELSE Marital_Status END AS Marital_Status,
         CASE WHEN Income_Category IS NULL THEN 'null' ELSE Income_Category END AS Income_Category,
         CASE WHEN Card_Category IS NULL THEN 'null' ELSE Card_Category END AS Card_Category
  FROM score_requests),
reference AS (SELECT column_name, bin, count(*) AS ref_n
              FROM (SELECT * FROM ref_binned UNPIVOT (bin FOR column_name IN (Customer_Age, Dependent_count, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio, Gender, Education_Level, Marital_Status, Income_Category, Card_Category)))
              GROUP BY column_name, bin),
current AS (SELECT month, column_name, bin, count(*) AS cur_n
            FROM (SELECT * FROM cur_binned UNPIVOT (bin FOR column_name IN (Customer_Age, Dependent_count, Total_Relationship_Count, Months_Inactive_12_mon, Contacts_Count_12_mon, Avg_Open_To_Buy, Total_Amt_Chng_Q4_Q1, Total_Trans_Amt, Total_Ct_Chng_Q4_Q1, Avg_Utilization_Ratio, Gender, Education_Level, Marital_Status, Income_Category, Card_Category)))
            GROUP BY month, column_name, bin),
ref_total AS (SELECT column_name, sum(ref_n) AS ref_total FROM reference GROUP BY column_name),
cur_total AS (SELECT month, column_name, sum(cur_n) AS cur_total FROM current GROUP BY month, column_name),
grid AS (SELECT month, column_name, bin FROM cur_total JOIN reference USING (column_name)
         UNION SELECT month, column_name, bin FROM current),
shares AS (
  SELECT g.column_name, g.month, t.cur_total,
         greatest(coalesce(r.ref_n, 0) / rt.ref_total, 1e-4) AS r,
         greatest(coalesce(c.cur_n, 0) / t.cur_total, 1e-4) AS c
  FROM grid g
  LEFT JOIN reference r USING (column_name, bin)
  LEFT JOIN current c USING (month, column_name, bin)
  JOIN ref_total rt USING (column_name)
  JOIN cur_total t USING (month, column_name))
SELECT column_name, month, sum((c - r) * ln(c / r)) AS psi, CAST(max(cur_total) AS BIGINT) AS rows
FROM shares GROUP BY column_name, month
