-- Valid indicator rows per packed class, with the class bits and its share.
WITH v AS (SELECT CAST(8 * peer_work + 4 * reflection + 2 * additional_resources + reminders AS BIGINT) AS class FROM indicators WHERE ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false))
SELECT class, lpad(bin(class), 4, '0') AS bits, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM v GROUP BY class
