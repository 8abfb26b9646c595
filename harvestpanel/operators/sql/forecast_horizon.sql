-- One row per forecast request and future step.
WITH horizon AS (
  SELECT request_id, CAST(s AS INTEGER) AS step, CAST(Year + s AS INTEGER) AS year
  FROM (SELECT request_id, Year, unnest(generate_series(1, greatest(horizon, 0))) AS s FROM forecast_requests)
)
SELECT * FROM horizon
