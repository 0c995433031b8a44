-- Per split: rows, usable rows, target mean and population variance, capped targets.
WITH h AS (
  SELECT split, medianHouseValue AS y,
         longitude IS NOT NULL AND latitude IS NOT NULL AND housingMedianAge IS NOT NULL AND totalRooms IS NOT NULL
         AND totalBedrooms IS NOT NULL AND population IS NOT NULL AND households IS NOT NULL AND medianIncome IS NOT NULL AS ok
  FROM housing_rows
)
SELECT split, count(*) AS rows, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS usable_rows,
       avg(CASE WHEN ok THEN y END) AS target_mean, var_pop(CASE WHEN ok THEN y END) AS target_variance,
       CAST(sum(CASE WHEN ok AND y >= 500001 THEN 1 ELSE 0 END) AS BIGINT) AS capped_rows
FROM h GROUP BY split
