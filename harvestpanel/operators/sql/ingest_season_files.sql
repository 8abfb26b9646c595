-- Cleaned panel rows of every accepted season CSV file, repeats kept.
WITH named AS (
  SELECT file_name, content,
         CASE WHEN contains(file_name, 'Yala') THEN 'Yala' WHEN contains(file_name, 'Maha') THEN 'Maha' ELSE 'Unknown' END AS Season,
         regexp_extract(file_name, '[0-9]{4}') AS digits
  FROM season_files WHERE ends_with(file_name, '.csv')
), split AS (
  SELECT *, CASE WHEN Season <> 'Unknown' AND digits <> '' THEN CAST(digits AS INTEGER) END AS Year,
         string_split_regex(decode(content), e'\r?\n') AS raw
  FROM named
), lined AS (
  SELECT *, CASE WHEN raw[-1] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS lines FROM split
), parsed AS (
  SELECT *, string_split(coalesce(lines[1], ''), ',') AS header, lines[2:] AS data FROM lined
), judged AS (
  SELECT *,
         CASE WHEN octet_length(content) = 0 OR len(list_filter(data, lambda l: len(string_split(l, ',')) > len(header))) > 0 THEN 'unreadable'
              WHEN Year IS NULL THEN 'no_period'
              WHEN NOT list_contains(header, 'District') THEN 'no_district' END AS reason,
         list_position(header, 'District') AS key_index
  FROM parsed
),
lines AS (
  SELECT Season, Year, header, unnest(data) AS line FROM judged WHERE reason IS NULL
), cells AS (
  SELECT Season, Year, header, string_split(line, ',') AS c FROM lines
), raw AS (
  SELECT Season, Year, list_contains(header, 'All_Schemes_Sown') AS has_sown,
         list_contains(header, 'All_Schemes_Harvested') AS has_harvested,
         CASE WHEN list_position(header, 'District') > 0 THEN c[list_position(header, 'District')] END AS d,
         CASE WHEN list_position(header, 'Major_Schemes_Sown') > 0 THEN c[list_position(header, 'Major_Schemes_Sown')] END AS r_Major_Schemes_Sown,
         CASE WHEN list_position(header, 'Minor_Schemes_Sown') > 0 THEN c[list_position(header, 'Minor_Schemes_Sown')] END AS r_Minor_Schemes_Sown,
         CASE WHEN list_position(header, 'Rainfed_Sown') > 0 THEN c[list_position(header, 'Rainfed_Sown')] END AS r_Rainfed_Sown,
         CASE WHEN list_position(header, 'All_Schemes_Sown') > 0 THEN c[list_position(header, 'All_Schemes_Sown')] END AS r_All_Schemes_Sown,
         CASE WHEN list_position(header, 'Major_Schemes_Harvested') > 0 THEN c[list_position(header, 'Major_Schemes_Harvested')] END AS r_Major_Schemes_Harvested,
         CASE WHEN list_position(header, 'Minor_Schemes_Harvested') > 0 THEN c[list_position(header, 'Minor_Schemes_Harvested')] END AS r_Minor_Schemes_Harvested,
         CASE WHEN list_position(header, 'Rainfed_Harvested') > 0 THEN c[list_position(header, 'Rainfed_Harvested')] END AS r_Rainfed_Harvested,
         CASE WHEN list_position(header, 'All_Schemes_Harvested') > 0 THEN c[list_position(header, 'All_Schemes_Harvested')] END AS r_All_Schemes_Harvested,
         CASE WHEN list_position(header, 'Major_Schemes_Yield') > 0 THEN c[list_position(header, 'Major_Schemes_Yield')] END AS r_Major_Schemes_Yield,
         CASE WHEN list_position(header, 'Minor_Schemes_Yield') > 0 THEN c[list_position(header, 'Minor_Schemes_Yield')] END AS r_Minor_Schemes_Yield,
         CASE WHEN list_position(header, 'Rainfed_Yield') > 0 THEN c[list_position(header, 'Rainfed_Yield')] END AS r_Rainfed_Yield,
         CASE WHEN list_position(header, 'Average_Yield') > 0 THEN c[list_position(header, 'Average_Yield')] END AS r_Average_Yield,
         CASE WHEN list_position(header, 'Nett_Extent_Harvested') > 0 THEN c[list_position(header, 'Nett_Extent_Harvested')] END AS r_Nett_Extent_Harvested,
         CASE WHEN list_position(header, 'Total_Production') > 0 THEN c[list_position(header, 'Total_Production')] END AS r_Total_Production,
         CASE WHEN list_position(header, 'Remarks') > 0 THEN c[list_position(header, 'Remarks')] END AS r_Remarks
  FROM cells
), parsed_rows AS (
  SELECT Season, Year, has_sown, has_harvested, upper(regexp_replace(d, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS District,
         CASE WHEN regexp_full_match(regexp_replace(r_Major_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Major_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Major_Schemes_Sown,
         CASE WHEN regexp_full_match(regexp_replace(r_Minor_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Minor_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Minor_Schemes_Sown,
         CASE WHEN regexp_full_match(regexp_replace(r_Rainfed_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Rainfed_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Rainfed_Sown,
         CASE WHEN regexp_full_match(regexp_replace(r_All_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_All_Schemes_Sown, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS All_Schemes_Sown,
         CASE WHEN regexp_full_match(regexp_replace(r_Major_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Major_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Major_Schemes_Harvested,
         CASE WHEN regexp_full_match(regexp_replace(r_Minor_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Minor_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Minor_Schemes_Harvested,
         CASE WHEN regexp_full_match(regexp_replace(r_Rainfed_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Rainfed_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Rainfed_Harvested,
         CASE WHEN regexp_full_match(regexp_replace(r_All_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_All_Schemes_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS All_Schemes_Harvested,
         CASE WHEN regexp_full_match(regexp_replace(r_Major_Schemes_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Major_Schemes_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Major_Schemes_Yield,
         CASE WHEN regexp_full_match(regexp_replace(r_Minor_Schemes_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Minor_Schemes_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Minor_Schemes_Yield,
         CASE WHEN regexp_full_match(regexp_replace(r_Rainfed_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Rainfed_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Rainfed_Yield,
         CASE WHEN regexp_full_match(regexp_replace(r_Average_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Average_Yield, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Average_Yield,
         CASE WHEN regexp_full_match(regexp_replace(r_Nett_Extent_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Nett_Extent_Harvested, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Nett_Extent_Harvested,
         CASE WHEN regexp_full_match(regexp_replace(r_Total_Production, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Total_Production, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Total_Production,
         CASE WHEN regexp_full_match(regexp_replace(r_Remarks, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(r_Remarks, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) END AS Remarks
  FROM raw
  WHERE d IS NOT NULL AND d NOT IN ('', '-', ' ') AND NOT contains(d, 'SRI_LANKA')
)
SELECT District,
       Major_Schemes_Sown,
       Minor_Schemes_Sown,
       Rainfed_Sown,
       CASE WHEN has_sown THEN All_Schemes_Sown ELSE Major_Schemes_Sown + Minor_Schemes_Sown + Rainfed_Sown END AS All_Schemes_Sown,
       Major_Schemes_Harvested,
       Minor_Schemes_Harvested,
       Rainfed_Harvested,
       CASE WHEN has_harvested THEN All_Schemes_Harvested ELSE Major_Schemes_Harvested + Minor_Schemes_Harvested + Rainfed_Harvested END AS All_Schemes_Harvested,
       Major_Schemes_Yield,
       Minor_Schemes_Yield,
       Rainfed_Yield,
       Average_Yield,
       Nett_Extent_Harvested,
       Total_Production,
       Remarks, Season, CAST(Year AS INTEGER) AS Year, Season || '_' || CAST(Year AS VARCHAR) AS Season_Year
FROM parsed_rows
