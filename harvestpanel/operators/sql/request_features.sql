-- Model inputs of each distinct prediction request.
WITH req AS (
  SELECT * FROM predict_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT request_id, upper(District) AS District_key,
       coalesce(Major_Schemes_Sown, 0.0) AS Major_Schemes_Sown, coalesce(Minor_Schemes_Sown, 0.0) AS Minor_Schemes_Sown,
       coalesce(Rainfed_Sown, 0.0) AS Rainfed_Sown, coalesce(Major_Schemes_Harvested, 0.0) AS Major_Schemes_Harvested,
       coalesce(Minor_Schemes_Harvested, 0.0) AS Minor_Schemes_Harvested, coalesce(Rainfed_Harvested, 0.0) AS Rainfed_Harvested,
       CASE WHEN All_Schemes_Sown > 0 THEN coalesce(All_Schemes_Harvested, 0.0) / All_Schemes_Sown ELSE 0.9 END AS Harvest_Efficiency,
       CASE WHEN All_Schemes_Sown > 0 THEN coalesce(Major_Schemes_Sown, 0.0) / All_Schemes_Sown ELSE 0.5 END AS Major_Scheme_Ratio,
       CASE WHEN All_Schemes_Sown > 0 THEN coalesce(Rainfed_Sown, 0.0) / All_Schemes_Sown ELSE 0.3 END AS Rainfed_Ratio,
       CASE WHEN Season = 'Yala' THEN 1 ELSE 0 END AS Is_Yala, CASE WHEN Season = 'Maha' THEN 1 ELSE 0 END AS Is_Maha,
       CAST(Year - 2004 AS INTEGER) AS Years_Since_2004
FROM req
