-- Rows per customer age.
SELECT Customer_Age, count(*) AS count FROM holders GROUP BY Customer_Age
