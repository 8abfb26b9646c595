-- Season and start year named by each season CSV file.
WITH named AS (
  SELECT file_name,
         CASE WHEN contains(file_name, 'Yala') THEN 'Yala' WHEN contains(file_name, 'Maha') THEN 'Maha' ELSE 'Unknown' END AS Season,
         regexp_extract(file_name, '[0-9]{4}') AS digits
  FROM season_files WHERE ends_with(file_name, '.csv')
)
SELECT file_name, Season,
       CASE WHEN Season <> 'Unknown' AND digits <> '' THEN CAST(digits AS INTEGER) END AS Year,
       Season <> 'Unknown' AND digits <> '' AS accepted
FROM named
