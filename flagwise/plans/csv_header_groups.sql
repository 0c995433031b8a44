-- CSV files of both upload trees grouped by (tree, header), with file and data-line counts.
WITH f AS (
  SELECT tree,
         list_transform(string_split(regexp_replace(string_split(body, chr(10))[1], '\r$', ''), ','), lambda c: trim(c)) AS names,
         list_transform(string_split(body, chr(10))[2:], lambda l: regexp_replace(l, '\r$', '')) AS rest
  FROM csv_files
  WHERE tree IN ('indicators', 'indicators_wide') AND regexp_matches(path, '(?i)\.csv$')
)
SELECT tree, array_to_string(names, ',') AS header, count(*) AS files,
       CAST(sum(len(list_filter(rest, lambda l: trim(l) <> ''))) AS BIGINT) AS data_lines
FROM f GROUP BY ALL
