-- Id, raw outcome and 0/1 target (0 only for the exact negative value).
SELECT CLIENTNUM, Attrition_Flag,
       CAST(CASE WHEN Attrition_Flag = 'Existing Customer' THEN 0 ELSE 1 END AS INTEGER) AS target
FROM holders
