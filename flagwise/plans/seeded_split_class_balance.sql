-- How each packed class divides between the exact seeded train and test splits.
WITH v AS (
  SELECT row_id, 8 * peer_work + 4 * reflection + 2 * additional_resources + reminders AS class, ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 15))::BIGINT AS h
  FROM indicators WHERE ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false)
), r AS (
  SELECT class, row_number() OVER (ORDER BY h, row_id) AS rn, count(*) OVER () AS n FROM v
)
SELECT CAST(class AS BIGINT) AS class, count(*) AS rows,
       CAST(sum(CASE WHEN rn <= floor(0.8 * n + 0.5) THEN 1 ELSE 0 END) AS BIGINT) AS train_rows,
       CAST(sum(CASE WHEN rn > floor(0.8 * n + 0.5) THEN 1 ELSE 0 END) AS BIGINT) AS test_rows
FROM r GROUP BY class
