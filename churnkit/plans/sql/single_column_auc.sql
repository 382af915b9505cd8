WITH labelled AS (
  SELECT Attrition_Flag IS DISTINCT FROM 'Existing Customer' AS churned,
         COLUMNS(* EXCLUDE (CLIENTNUM, Attrition_Flag, Gender, Education_Level, Marital_Status, Income_Category,
                            Card_Category))::DOUBLE
  FROM holders),
filled AS (
  SELECT * FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (churned)) INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)),
ranked AS (
  SELECT column_name, churned,
         rank() OVER (PARTITION BY column_name ORDER BY value)
         + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2.0 AS middle_rank
  FROM filled)
SELECT column_name, count(*) AS filled_rows,
       (sum(middle_rank) FILTER (churned) - count(*) FILTER (churned) * (count(*) FILTER (churned) + 1) / 2.0)
       / nullif(count(*) FILTER (churned) * count(*) FILTER (NOT churned), 0) AS auc
FROM ranked GROUP BY column_name
