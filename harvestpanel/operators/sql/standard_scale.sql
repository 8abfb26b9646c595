-- Mean and population-deviation scale of each model input.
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
codes AS (
  SELECT District, CAST(row_number() OVER (ORDER BY District) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT District FROM crop_panel)
),
matrix AS (
SELECT f.District, f.Season, f.Year,
       f.Major_Schemes_Sown, f.Minor_Schemes_Sown, f.Rainfed_Sown,
       f.Major_Schemes_Harvested, f.Minor_Schemes_Harvested, f.Rainfed_Harvested,
       f.Harvest_Efficiency, f.Major_Scheme_Ratio, f.Rainfed_Ratio,
       f.Is_Yala::DOUBLE AS Is_Yala, f.Is_Maha::DOUBLE AS Is_Maha, f.Years_Since_2004::DOUBLE AS Years_Since_2004,
       c.code::DOUBLE AS District_Encoded, f.Average_Yield, f.Total_Production
FROM feat f JOIN codes c USING (District)
)
SELECT feature, CAST(position AS INTEGER) AS position, mean, scale FROM (
SELECT 'Major_Schemes_Sown' AS feature, 0 AS position, avg(Major_Schemes_Sown) AS mean, CASE WHEN stddev_pop(Major_Schemes_Sown) > 0 THEN stddev_pop(Major_Schemes_Sown) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Minor_Schemes_Sown' AS feature, 1 AS position, avg(Minor_Schemes_Sown) AS mean, CASE WHEN stddev_pop(Minor_Schemes_Sown) > 0 THEN stddev_pop(Minor_Schemes_Sown) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Rainfed_Sown' AS feature, 2 AS position, avg(Rainfed_Sown) AS mean, CASE WHEN stddev_pop(Rainfed_Sown) > 0 THEN stddev_pop(Rainfed_Sown) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Major_Schemes_Harvested' AS feature, 3 AS position, avg(Major_Schemes_Harvested) AS mean, CASE WHEN stddev_pop(Major_Schemes_Harvested) > 0 THEN stddev_pop(Major_Schemes_Harvested) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Minor_Schemes_Harvested' AS feature, 4 AS position, avg(Minor_Schemes_Harvested) AS mean, CASE WHEN stddev_pop(Minor_Schemes_Harvested) > 0 THEN stddev_pop(Minor_Schemes_Harvested) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Rainfed_Harvested' AS feature, 5 AS position, avg(Rainfed_Harvested) AS mean, CASE WHEN stddev_pop(Rainfed_Harvested) > 0 THEN stddev_pop(Rainfed_Harvested) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Harvest_Efficiency' AS feature, 6 AS position, avg(Harvest_Efficiency) AS mean, CASE WHEN stddev_pop(Harvest_Efficiency) > 0 THEN stddev_pop(Harvest_Efficiency) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Major_Scheme_Ratio' AS feature, 7 AS position, avg(Major_Scheme_Ratio) AS mean, CASE WHEN stddev_pop(Major_Scheme_Ratio) > 0 THEN stddev_pop(Major_Scheme_Ratio) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Rainfed_Ratio' AS feature, 8 AS position, avg(Rainfed_Ratio) AS mean, CASE WHEN stddev_pop(Rainfed_Ratio) > 0 THEN stddev_pop(Rainfed_Ratio) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Is_Yala' AS feature, 9 AS position, avg(Is_Yala) AS mean, CASE WHEN stddev_pop(Is_Yala) > 0 THEN stddev_pop(Is_Yala) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Is_Maha' AS feature, 10 AS position, avg(Is_Maha) AS mean, CASE WHEN stddev_pop(Is_Maha) > 0 THEN stddev_pop(Is_Maha) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'Years_Since_2004' AS feature, 11 AS position, avg(Years_Since_2004) AS mean, CASE WHEN stddev_pop(Years_Since_2004) > 0 THEN stddev_pop(Years_Since_2004) ELSE 1.0 END AS scale FROM matrix
UNION ALL SELECT 'District_Encoded' AS feature, 12 AS position, avg(District_Encoded) AS mean, CASE WHEN stddev_pop(District_Encoded) > 0 THEN stddev_pop(District_Encoded) ELSE 1.0 END AS scale FROM matrix
)
