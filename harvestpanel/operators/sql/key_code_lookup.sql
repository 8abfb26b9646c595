-- District code of each distinct request, -1 when unseen.
WITH req AS (
  SELECT * FROM predict_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
codes AS (
  SELECT District, CAST(row_number() OVER (ORDER BY District) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT District FROM crop_panel)
)
SELECT r.request_id, upper(r.District) AS District_key, coalesce(c.code, -1) AS District_Encoded
FROM req r LEFT JOIN codes c ON upper(r.District) = c.District
