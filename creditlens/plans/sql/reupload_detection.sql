-- Uploads whose name and every line equal an earlier upload's, with the first such upload.
WITH u AS (
  SELECT upload_id, any_value(file_name) AS file_name, min(received_at) AS received_at, count(*) AS n_lines,
         string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM survey_uploads GROUP BY upload_id
),
r AS (
  SELECT *, first_value(upload_id) OVER (PARTITION BY file_name, content ORDER BY received_at, upload_id) AS original_upload_id
  FROM u
)
SELECT upload_id, original_upload_id, n_lines FROM r WHERE upload_id <> original_upload_id
