-- Row, district and year counts of the panel.
SELECT count(*) AS rows, count(DISTINCT District) AS districts, count(DISTINCT Year) AS years,
       CAST(min(Year) AS INTEGER) AS first_year, CAST(max(Year) AS INTEGER) AS last_year
FROM crop_panel
