-- Lines each loaded season file contributes to the panel.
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
)
SELECT file_name, Season, Year,
       CAST(len(list_filter(data, lambda l: string_split(l, ',')[key_index] IS NOT NULL
                               AND string_split(l, ',')[key_index] NOT IN ('', '-', ' ')
                               AND NOT contains(string_split(l, ',')[key_index], 'SRI_LANKA'))) AS BIGINT) AS rows_kept
FROM judged WHERE reason IS NULL
