-- Ones, zeros and unusable cells per label over all indicator rows.
WITH l AS (
  SELECT 'Peer-Work' AS label, peer_work AS v FROM indicators
  UNION ALL SELECT 'Reflection', reflection FROM indicators
  UNION ALL SELECT 'Additional-Resources', additional_resources FROM indicators
  UNION ALL SELECT 'Reminders', reminders FROM indicators
)
SELECT label,
       CAST(sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS BIGINT) AS ones,
       CAST(sum(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zeros,
       CAST(sum(CASE WHEN v IN (0, 1) THEN 0 ELSE 1 END) AS BIGINT) AS unusable,
       sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN v IN (0, 1) THEN 1 ELSE 0 END), 0) AS share_ones
FROM l GROUP BY label
