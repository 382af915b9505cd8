-- Export records whose field count differs from their file's header.
WITH counted AS (
  SELECT file_name, line_no, line,
         length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 AS fields
  FROM holder_csv_lines),
headers AS (SELECT file_name, fields AS expected FROM counted WHERE line_no = 1)
SELECT c.file_name, CAST(c.line_no AS INTEGER) AS line_no,
       CASE WHEN c.fields < h.expected THEN 'too_few_fields' ELSE 'too_many_fields' END AS problem,
       CAST(c.fields AS INTEGER) AS fields, CAST(h.expected AS INTEGER) AS expected
FROM counted c JOIN headers h USING (file_name)
WHERE c.line_no > 1 AND trim(c.line) <> '' AND c.fields <> h.expected
