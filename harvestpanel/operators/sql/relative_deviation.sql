-- Relative deviation of actual from expected values.
SELECT check_id,
       CASE WHEN predicted_yield > 0 THEN abs(actual_yield - predicted_yield) / predicted_yield ELSE 0.0 END AS yield_deviation,
       CASE WHEN predicted_production > 0 THEN abs(actual_production - predicted_production) / predicted_production ELSE 0.0 END AS production_deviation
FROM yield_checks
