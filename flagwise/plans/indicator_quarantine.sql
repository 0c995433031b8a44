-- Each indicator row failing a check, with the first failing reason and cell.
WITH c AS (
  SELECT row_id,
         CASE WHEN ind_01 IS NULL OR isnan(ind_01) THEN 'ind_01' WHEN ind_02 IS NULL OR isnan(ind_02) THEN 'ind_02' WHEN ind_03 IS NULL OR isnan(ind_03) THEN 'ind_03' WHEN ind_04 IS NULL OR isnan(ind_04) THEN 'ind_04' WHEN ind_05 IS NULL OR isnan(ind_05) THEN 'ind_05' WHEN ind_06 IS NULL OR isnan(ind_06) THEN 'ind_06' WHEN ind_07 IS NULL OR isnan(ind_07) THEN 'ind_07' WHEN ind_08 IS NULL OR isnan(ind_08) THEN 'ind_08' WHEN ind_09 IS NULL OR isnan(ind_09) THEN 'ind_09' WHEN ind_10 IS NULL OR isnan(ind_10) THEN 'ind_10' WHEN ind_11 IS NULL OR isnan(ind_11) THEN 'ind_11' END AS mf,
         CASE WHEN peer_work IS NULL THEN 'peer_work' WHEN reflection IS NULL THEN 'reflection'
              WHEN additional_resources IS NULL THEN 'additional_resources' WHEN reminders IS NULL THEN 'reminders' END AS ml,
         CASE WHEN peer_work NOT IN (0, 1) THEN 'peer_work' WHEN reflection NOT IN (0, 1) THEN 'reflection'
              WHEN additional_resources NOT IN (0, 1) THEN 'additional_resources' WHEN reminders NOT IN (0, 1) THEN 'reminders' END AS bl
  FROM indicators
)
SELECT row_id,
       CASE WHEN mf IS NOT NULL THEN 'missing_feature' WHEN ml IS NOT NULL THEN 'missing_label' ELSE 'bad_label' END AS reason,
       coalesce(mf, ml, bl) AS "column"
FROM c WHERE coalesce(mf, ml, bl) IS NOT NULL
