-- History-based yield adjustments per forecast step, random terms at their mean.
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
quad_m AS (
  SELECT District, Season, count(*) AS n, count(DISTINCT Year) AS years,
         avg(t) AS mt, avg(t * t) AS mv, avg(Average_Yield) AS my,
         var_pop(t) AS stt, var_pop(t * t) AS svv, covar_pop(t, t * t) AS stv,
         covar_pop(t, Average_Yield) AS sty, covar_pop(t * t, Average_Yield) AS svy, var_pop(Average_Yield) AS syy
  FROM (SELECT *, (Year - 2004)::DOUBLE AS t FROM feat) GROUP BY District, Season
), quad AS (
  SELECT District, Season,
         (sty * svv - svy * stv) / (stt * svv - stv * stv) AS c1,
         (svy * stt - sty * stv) / (stt * svv - stv * stv) AS c2,
         my, mt, mv, sty, svy, syy
  FROM quad_m WHERE n >= 3 AND years >= 3
), quad_fit AS (
  SELECT District, Season, my - c1 * mt - c2 * mv AS c0, c1, c2,
         CASE WHEN syy > 0 THEN (c1 * sty + c2 * svy) / syy END AS r2
  FROM quad
),
ordered AS (
  SELECT f.District, f.Season, f.Year, f.Average_Yield, f.Total_Production,
         CAST(row_number() OVER (PARTITION BY f.District, f.Season ORDER BY f.Year, f.Average_Yield, f.Total_Production) - 1 AS INTEGER) AS position,
         f.Average_Yield - (fit.intercept + fit.slope * f.Year::DOUBLE) AS residual, fit.n
  FROM feat f JOIN fit USING (District, Season)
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
),
season_means AS (
  SELECT District, Season, avg(Average_Yield) AS season_mean
  FROM feat WHERE Season IN ('Yala', 'Maha') GROUP BY District, Season
), season_eff AS (
  SELECT District, Season, season_mean,
         CASE WHEN count(*) OVER (PARTITION BY District) = 2
              THEN season_mean - avg(season_mean) OVER (PARTITION BY District) ELSE 0.0 END AS effect
  FROM season_means
),
inputs AS (
  SELECT District, Season,
         CASE WHEN count(*) >= 3 AND min(Year) <> max(Year) THEN (count(*) * sum((Year - 2004) * Major_Schemes_Sown) - sum(Year - 2004) * sum(Major_Schemes_Sown)) / (count(*) * sum((Year - 2004) * (Year - 2004)) - sum(Year - 2004) * sum(Year - 2004))::DOUBLE ELSE 0.0 END AS major_sown_slope,
         CASE WHEN count(*) >= 3 AND min(Year) <> max(Year) THEN (count(*) * sum((Year - 2004) * Minor_Schemes_Sown) - sum(Year - 2004) * sum(Minor_Schemes_Sown)) / (count(*) * sum((Year - 2004) * (Year - 2004)) - sum(Year - 2004) * sum(Year - 2004))::DOUBLE ELSE 0.0 END AS minor_sown_slope,
         CASE WHEN count(*) >= 3 AND min(Year) <> max(Year) THEN (count(*) * sum((Year - 2004) * Rainfed_Sown) - sum(Year - 2004) * sum(Rainfed_Sown)) / (count(*) * sum((Year - 2004) * (Year - 2004)) - sum(Year - 2004) * sum(Year - 2004))::DOUBLE ELSE 0.0 END AS rainfed_sown_slope,
         CASE WHEN count(*) >= 3 AND min(Year) <> max(Year) THEN (count(*) * sum((Year - 2004) * Harvest_Efficiency) - sum(Year - 2004) * sum(Harvest_Efficiency)) / (count(*) * sum((Year - 2004) * (Year - 2004)) - sum(Year - 2004) * sum(Year - 2004))::DOUBLE ELSE 0.0 END AS efficiency_slope
  FROM feat GROUP BY District, Season
),
trend AS (
  SELECT fit.District, fit.Season,
         CASE WHEN q.r2 IS NOT NULL AND fit.r2 IS NOT NULL AND q.r2 > fit.r2 + 0.05::DOUBLE THEN 'polynomial' ELSE 'linear' END AS trend_type
  FROM fit LEFT JOIN quad_fit q USING (District, Season)
),
variab AS (
  SELECT District, Season, stddev_pop(Average_Yield) AS yield_std, stddev_pop(Total_Production) AS production_std,
         stddev_pop(residual) AS residual_std
  FROM ordered GROUP BY District, Season
),
profile AS (
  SELECT fit.District, fit.Season, fit.n, fit.first_year, fit.slope, fit.intercept, trend.trend_type,
         v.yield_std, v.production_std, a.step_std, v.residual_std, a.autocorr_1, a.autocorr_2,
         coalesce(se.effect, 0.0) AS season_effect,
         i.major_sown_slope, i.minor_sown_slope, i.rainfed_sown_slope
  FROM fit
  JOIN trend USING (District, Season)
  JOIN variab v USING (District, Season)
  JOIN autocorr a USING (District, Season)
  JOIN inputs i USING (District, Season)
  LEFT JOIN season_eff se USING (District, Season)
),
lookup AS (
  SELECT r.request_id, r.Year AS base_year, r.horizon, r.District AS req_district, r.Season AS req_season,
         r.Major_Schemes_Sown, r.Minor_Schemes_Sown, r.Rainfed_Sown, r.All_Schemes_Sown,
         r.Major_Schemes_Harvested, r.Minor_Schemes_Harvested, r.Rainfed_Harvested, r.All_Schemes_Harvested,
         p.District IS NOT NULL AS has_history,
         CASE WHEN p.District IS NULL THEN 0 ELSE p.n END AS n,
         p.first_year,
         CASE WHEN p.District IS NULL THEN 0.0 ELSE p.slope END AS slope,
         CASE WHEN p.District IS NULL THEN 3500.0 ELSE p.intercept END AS intercept,
         CASE WHEN p.District IS NULL THEN 'linear' ELSE p.trend_type END AS trend_type,
         CASE WHEN p.District IS NULL THEN 300.0 ELSE p.yield_std END AS yield_std,
         CASE WHEN p.District IS NULL THEN 8000.0 ELSE p.production_std END AS production_std,
         CASE WHEN p.District IS NULL THEN 200.0 ELSE p.step_std END AS step_std,
         CASE WHEN p.District IS NULL THEN 250.0 ELSE p.residual_std END AS residual_std,
         CASE WHEN p.District IS NULL THEN 0.3 ELSE p.autocorr_1 END AS autocorr_1,
         CASE WHEN p.District IS NULL THEN 0.1 ELSE p.autocorr_2 END AS autocorr_2,
         CASE WHEN p.District IS NULL THEN 0.0 ELSE p.season_effect END AS season_effect,
         p.major_sown_slope, p.minor_sown_slope, p.rainfed_sown_slope
  FROM forecast_requests r LEFT JOIN profile p ON upper(r.District) = p.District AND r.Season = p.Season
),
horizon AS (
  SELECT request_id, CAST(s AS INTEGER) AS step, CAST(Year + s AS INTEGER) AS year
  FROM (SELECT request_id, Year, unnest(generate_series(1, greatest(horizon, 0))) AS s FROM forecast_requests)
),
cycles AS (
  SELECT District, Season, L, position % L AS phase, avg(residual) AS effect
  FROM ordered, (SELECT unnest([3, 4, 5, 6, 7]) AS L)
  WHERE n >= 8 AND L <= least(7, n // 2 - 1)
  GROUP BY District, Season, L, position % L
), cyc AS (
  SELECT h.request_id, h.step, avg(c.effect) AS cyclical
  FROM horizon h JOIN lookup l USING (request_id)
  JOIN cycles c ON c.District = upper(l.req_district) AND c.Season = l.req_season
   AND c.phase = ((h.year - l.first_year) % c.L + c.L) % c.L
  GROUP BY h.request_id, h.step
), parts AS (
  SELECT h.request_id, h.step,
         CASE WHEN l.trend_type = 'polynomial'
              THEN (q.c0 + q.c1 * (h.year - 2004)::DOUBLE + q.c2 * (h.year - 2004)::DOUBLE * (h.year - 2004)::DOUBLE)
                   - (l.intercept + l.slope * l.base_year::DOUBLE)
              ELSE l.slope * h.step END AS trend,
         coalesce(cyc.cyclical, 0.0) AS cyclical,
         0.1 * l.season_effect AS seasonal
  FROM horizon h JOIN lookup l USING (request_id)
  LEFT JOIN quad_fit q ON q.District = upper(l.req_district) AND q.Season = l.req_season
  LEFT JOIN cyc ON cyc.request_id = h.request_id AND cyc.step = h.step
)
SELECT request_id, step, trend, cyclical, seasonal, 0.0::DOUBLE AS autocorr, 0.0::DOUBLE AS weather, 0.0::DOUBLE AS longterm,
       trend + cyclical + seasonal AS total_adjustment
FROM parts
