-- Anomalies by kind for each selectable threshold, with their share of all checks.
WITH filled AS (
  SELECT District,
         coalesce(Major_Schemes_Sown, 0.0) AS Major_Schemes_Sown,
         coalesce(Minor_Schemes_Sown, 0.0) AS Minor_Schemes_Sown,
         coalesce(Rainfed_Sown, 0.0) AS Rainfed_Sown,
         coalesce(All_Schemes_Sown, 0.0) AS All_Schemes_Sown,
         coalesce(Major_Schemes_Harvested, 0.0) AS Major_Schemes_Harvested,
         coalesce(Minor_Schemes_Harvested, 0.0) AS Minor_Schemes_Harvested,
         coalesce(Rainfed_Harvested, 0.0) AS Rainfed_Harvested,
         coalesce(All_Schemes_Harvested, 0.0) AS All_Schemes_Harvested,
         coalesce(Major_Schemes_Yield, 0.0) AS Major_Schemes_Yield,
         coalesce(Minor_Schemes_Yield, 0.0) AS Minor_Schemes_Yield,
         coalesce(Rainfed_Yield, 0.0) AS Rainfed_Yield,
         coalesce(Average_Yield, 0.0) AS Average_Yield,
         coalesce(Nett_Extent_Harvested, 0.0) AS Nett_Extent_Harvested,
         coalesce(Total_Production, 0.0) AS Total_Production,
         Season, Year, Season_Year
  FROM crop_panel
), feat AS (
  SELECT *,
         CASE WHEN All_Schemes_Sown > 0 THEN All_Schemes_Harvested / All_Schemes_Sown ELSE 0.0 END AS Harvest_Efficiency,
         CASE WHEN All_Schemes_Sown > 0 THEN Major_Schemes_Sown / All_Schemes_Sown ELSE 0.0 END AS Major_Scheme_Ratio,
         CASE WHEN All_Schemes_Sown > 0 THEN Rainfed_Sown / All_Schemes_Sown ELSE 0.0 END AS Rainfed_Ratio,
         CASE WHEN Season = 'Yala' THEN 1 ELSE 0 END AS Is_Yala,
         CASE WHEN Season = 'Maha' THEN 1 ELSE 0 END AS Is_Maha,
         CAST(Year - 2004 AS INTEGER) AS Years_Since_2004
  FROM filled
),
key_stats AS (
  SELECT District, avg(Average_Yield) AS yield_mean, stddev_samp(Average_Yield) AS yield_std,
         min(Average_Yield) AS yield_min, max(Average_Yield) AS yield_max,
         avg(Total_Production) AS production_mean, stddev_samp(Total_Production) AS production_std,
         min(Total_Production) AS production_min, max(Total_Production) AS production_max
  FROM feat GROUP BY District
),
checks AS (
  SELECT y.*, t::DOUBLE AS t, coalesce(y.actual_yield < k.yield_min OR y.actual_yield > k.yield_max, false) AS outside_range
  FROM yield_checks y LEFT JOIN key_stats k ON upper(y.District) = k.District,
       (SELECT unnest([0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]::DOUBLE[]) AS t)
),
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
SELECT t AS threshold, CASE WHEN flagged THEN kind ELSE 'Normal' END AS anomaly_type,
       count(*) AS anomalies, count(*) / (SELECT count(*) FROM yield_checks)::DOUBLE AS share
FROM judged WHERE flagged OR outside_range
GROUP BY ALL
