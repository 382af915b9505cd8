-- Role of each column of the snapshot after dropping the id and the two trailing columns.
WITH cols AS (
  SELECT column_name, ordinal_position, data_type,
         count(*) OVER () AS n
  FROM information_schema.columns WHERE table_name = 'holders'),
trimmed AS (
  SELECT column_name, data_type, ordinal_position
  FROM cols WHERE column_name <> 'CLIENTNUM' AND ordinal_position <= n - 2)
SELECT column_name,
       CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INTEGER) AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                      ELSE lower(data_type) END AS data_type,
       CASE WHEN column_name = 'Attrition_Flag' THEN 'outcome'
            WHEN data_type = 'VARCHAR' THEN 'categorical'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE 'other' END AS role
FROM trimmed
