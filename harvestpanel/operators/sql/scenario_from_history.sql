-- Request areas completed from district history.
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
key_defaults AS (
  SELECT District, CAST(trunc(avg(Major_Schemes_Sown)) AS BIGINT) AS major_sown,
         CAST(trunc(avg(Minor_Schemes_Sown)) AS BIGINT) AS minor_sown,
         CAST(trunc(avg(Rainfed_Sown)) AS BIGINT) AS rainfed_sown,
         avg(Harvest_Efficiency) AS efficiency
  FROM feat GROUP BY District
),
req AS (
  SELECT * FROM predict_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
scen AS (
  SELECT r.request_id, upper(r.District) AS District_key,
         coalesce(CAST(trunc(r.Major_Schemes_Sown) AS BIGINT), d.major_sown, 20000) AS major_sown,
         coalesce(CAST(trunc(r.Minor_Schemes_Sown) AS BIGINT), d.minor_sown, 10000) AS minor_sown,
         coalesce(CAST(trunc(r.Rainfed_Sown) AS BIGINT), d.rainfed_sown, 5000) AS rainfed_sown,
         coalesce(d.efficiency, 0.9) AS e
  FROM req r LEFT JOIN key_defaults d ON upper(r.District) = d.District
), harv AS (
  SELECT *, CAST(trunc(major_sown * e) AS BIGINT) AS major_harvested,
         CAST(trunc(minor_sown * e) AS BIGINT) AS minor_harvested,
         CAST(trunc(rainfed_sown * e * 0.8::DOUBLE) AS BIGINT) AS rainfed_harvested
  FROM scen
)
SELECT request_id, District_key, major_sown, minor_sown, rainfed_sown,
       major_sown + minor_sown + rainfed_sown AS total_sown,
       major_harvested, minor_harvested, rainfed_harvested,
       major_harvested + minor_harvested + rainfed_harvested AS total_harvested,
       CASE WHEN major_sown + minor_sown + rainfed_sown <> 0
            THEN 100.0 * (major_harvested + minor_harvested + rainfed_harvested)::DOUBLE / (major_sown + minor_sown + rainfed_sown)::DOUBLE END AS efficiency_pct
FROM harv
