-- Pooled cell variance of the valid feature matrix and the two kernel widths.
WITH v AS (SELECT [ind_01, ind_02, ind_03, ind_04, ind_05, ind_06, ind_07, ind_08, ind_09, ind_10, ind_11] AS x FROM indicators WHERE ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false)),
c AS (SELECT unnest(x) AS v FROM v)
SELECT CAST(count(*) / 11 AS BIGINT) AS rows, 11 AS features, var_pop(v) AS variance,
       1.0 / (11 * var_pop(v)) AS gamma_scale, 1.0 / 11 AS gamma_auto
FROM c
