-- Size of the training matrix.
SELECT CAST(sum(CASE WHEN ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false) THEN 1 ELSE 0 END) AS BIGINT) AS rows,
       11 AS features,
       CAST(count(DISTINCT CASE WHEN ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false) THEN 8 * peer_work + 4 * reflection + 2 * additional_resources + reminders END) AS BIGINT) AS classes,
       CAST(sum(CASE WHEN ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false) THEN 0 ELSE 1 END) AS BIGINT) AS invalid_rows
FROM indicators
