-- Feature table: zero-filled measures, guarded ratios, season flags and year offset.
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
)
SELECT * FROM feat
