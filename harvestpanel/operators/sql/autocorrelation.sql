-- Lag-1 and lag-2 yield autocorrelation per series.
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
line AS (
  SELECT District, Season, count(*) AS n, CAST(min(Year) AS INTEGER) AS first_year, CAST(max(Year) AS INTEGER) AS last_year,
         avg(Average_Yield) AS my, sum(Year - 2004)::DOUBLE AS st, sum((Year - 2004) * (Year - 2004))::DOUBLE AS stt,
         sum(Average_Yield) AS sy, sum((Year - 2004) * Average_Yield) AS sty,
         var_pop(Year::DOUBLE) AS sxx, var_pop(Average_Yield) AS syy, covar_pop(Year::DOUBLE, Average_Yield) AS sxy
  FROM feat GROUP BY District, Season
), fit0 AS (
  SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM line
), fit AS (
  SELECT *,
         n >= 3 AND first_year <> last_year AS has_line,
         CASE WHEN n >= 3 AND first_year <> last_year THEN b ELSE 0.0 END AS slope,
         CASE WHEN n >= 3 AND first_year <> last_year THEN (sy - b * st) / n - b * 2004 ELSE my END AS intercept,
         CASE WHEN n >= 3 AND first_year <> last_year THEN (CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 0.0 END) END AS r2
  FROM fit0
),
lagged AS (
  SELECT District, Season, n, Average_Yield AS y,
         lag(Average_Yield, 1) OVER w AS y1, lag(Average_Yield, 2) OVER w AS y2
  FROM (SELECT f.*, fit.n FROM feat f JOIN fit USING (District, Season))
  WINDOW w AS (PARTITION BY District, Season ORDER BY Year, Average_Yield, Total_Production)
), lag_stats AS (
  SELECT District, Season, any_value(n) AS n,
         stddev_pop(y - y1) AS step_std,
         covar_pop(y1, y) FILTER (WHERE y1 IS NOT NULL) AS c1, var_pop(y1) FILTER (WHERE y1 IS NOT NULL) AS a1, var_pop(y) FILTER (WHERE y1 IS NOT NULL) AS b1,
         covar_pop(y2, y) FILTER (WHERE y2 IS NOT NULL) AS c2, var_pop(y2) FILTER (WHERE y2 IS NOT NULL) AS a2, var_pop(y) FILTER (WHERE y2 IS NOT NULL) AS b2
  FROM lagged GROUP BY District, Season
), autocorr AS (
  SELECT District, Season, step_std,
         CASE WHEN n > 1 THEN (CASE WHEN a1 > 0 AND b1 > 0 THEN c1 / sqrt(a1 * b1) END) ELSE 0.0 END AS autocorr_1,
         CASE WHEN n > 2 THEN (CASE WHEN a2 > 0 AND b2 > 0 THEN c2 / sqrt(a2 * b2) END) ELSE 0.0 END AS autocorr_2
  FROM lag_stats
)
SELECT District, Season, autocorr_1, autocorr_2 FROM autocorr
