-- District codes by sorted position.
WITH codes AS (
  SELECT District, CAST(row_number() OVER (ORDER BY District) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT District FROM crop_panel)
)
SELECT * FROM codes
