-- Header positions of every upload with their canonical names and a duplicate flag.
WITH h AS (
  SELECT upload_id,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), ',') AS names
  FROM survey_uploads WHERE line_no = 0
),
p AS (
  SELECT upload_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS raw FROM h
),
m AS (SELECT alias, arg_max(canonical, seq) AS canonical FROM field_aliases GROUP BY alias),
n AS (
  SELECT upload_id, position,
         regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS header
  FROM p
)
SELECT upload_id, position, header, coalesce(m.canonical, header) AS column_name,
       count(*) OVER (PARTITION BY upload_id, coalesce(m.canonical, header)) > 1 AS duplicate
FROM n LEFT JOIN m ON m.alias = n.header
