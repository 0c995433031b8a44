-- Four named flags of every scorable indicator row under the default saved model.
WITH m AS (
  SELECT DISTINCT class_a, class_b, weights, intercept FROM svm_models WHERE model_id = 'svc-linear-2026-02'
), r AS (
  SELECT row_id, [ind_01, ind_02, ind_03, ind_04, ind_05, ind_06, ind_07, ind_08, ind_09, ind_10, ind_11] AS x FROM indicators WHERE ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11)
), mg AS (
  SELECT r.row_id, m.class_a, m.class_b,
         list_reduce(list_transform(list_zip(m.weights, r.x), lambda t: t[1] * t[2]), lambda a, b: a + b) + m.intercept AS margin
  FROM r JOIN m ON TRUE
), v AS (
  SELECT row_id, CASE WHEN margin > 0 THEN class_a ELSE class_b END AS cls, count(*) AS votes FROM mg GROUP BY ALL
), p AS (
  SELECT row_id, CAST(arg_max(cls, votes * 1000 - cls) AS BIGINT) AS c FROM v GROUP BY row_id
)
SELECT row_id, c AS predicted_class,
       CAST((c >> 3) & 1 AS INTEGER) AS peer_work, CAST((c >> 2) & 1 AS INTEGER) AS reflection,
       CAST((c >> 1) & 1 AS INTEGER) AS additional_resources, CAST(c & 1 AS INTEGER) AS reminders,
       '{"Peer-Work":"' || ((c >> 3) & 1) || '","Reflection":"' || ((c >> 2) & 1) || '","Additional-Resources":"'
         || ((c >> 1) & 1) || '","Reminders":"' || (c & 1) || '"}' AS flags
FROM p
