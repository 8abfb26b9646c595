-- Threshold flag (t = 0.3) and first kind of stray per check.
WITH checks AS (SELECT *, 0.3::DOUBLE AS t FROM yield_checks),
dev AS (
  SELECT *,
         CASE WHEN predicted_yield > 0 THEN abs(actual_yield - predicted_yield) / predicted_yield ELSE 0.0 END AS yield_deviation,
         CASE WHEN predicted_production > 0 THEN abs(actual_production - predicted_production) / predicted_production ELSE 0.0 END AS production_deviation
  FROM checks
),
judged AS (
  SELECT *,
         coalesce(yield_deviation > t, false) OR coalesce(production_deviation > t, false) AS flagged,
         CASE WHEN actual_yield < predicted_yield * (1.0::DOUBLE - t) THEN 'Low Yield'
              WHEN actual_yield > predicted_yield * (1.0::DOUBLE + t) THEN 'High Yield'
              WHEN actual_production < predicted_production * (1.0::DOUBLE - t) THEN 'Low Production'
              WHEN actual_production > predicted_production * (1.0::DOUBLE + t) THEN 'High Production'
              ELSE 'Normal' END AS kind
  FROM dev
)
SELECT check_id, flagged, CASE WHEN flagged THEN kind ELSE 'Normal' END AS anomaly_type FROM judged
