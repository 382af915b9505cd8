-- Raw outcome values, their counts and targets.
SELECT Attrition_Flag, count(*) AS count,
       CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target
FROM holders GROUP BY Attrition_Flag
