-- MAE, RMSE and R squared of the stored expected values.
WITH pairs AS (
  SELECT 'yield' AS target, actual_yield AS a, predicted_yield AS p FROM yield_checks
  UNION ALL
  SELECT 'production', actual_production, predicted_production FROM yield_checks
), kept AS (SELECT * FROM pairs WHERE a IS NOT NULL AND p IS NOT NULL),
means AS (SELECT target, avg(a) AS ma FROM kept GROUP BY target)
SELECT target, count(*) AS n, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       CASE WHEN sum((a - ma) * (a - ma)) > 0 THEN 1 - sum((a - p) * (a - p)) / sum((a - ma) * (a - ma)) END AS r2
FROM kept JOIN means USING (target) GROUP BY target
