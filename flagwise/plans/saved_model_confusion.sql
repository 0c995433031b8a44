-- Valid rows by true and predicted class under the default saved model.
WITH m AS (
  SELECT DISTINCT class_a, class_b, weights, intercept FROM svm_models WHERE model_id = 'svc-linear-2026-02'
), r AS (
  SELECT row_id, [ind_01, ind_02, ind_03, ind_04, ind_05, ind_06, ind_07, ind_08, ind_09, ind_10, ind_11] AS x, 8 * peer_work + 4 * reflection + 2 * additional_resources + reminders AS true_class FROM indicators WHERE ind_01 IS NOT NULL AND NOT isnan(ind_01) AND ind_02 IS NOT NULL AND NOT isnan(ind_02) AND ind_03 IS NOT NULL AND NOT isnan(ind_03) AND ind_04 IS NOT NULL AND NOT isnan(ind_04) AND ind_05 IS NOT NULL AND NOT isnan(ind_05) AND ind_06 IS NOT NULL AND NOT isnan(ind_06) AND ind_07 IS NOT NULL AND NOT isnan(ind_07) AND ind_08 IS NOT NULL AND NOT isnan(ind_08) AND ind_09 IS NOT NULL AND NOT isnan(ind_09) AND ind_10 IS NOT NULL AND NOT isnan(ind_10) AND ind_11 IS NOT NULL AND NOT isnan(ind_11) AND coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false)
), mg AS (
  SELECT r.row_id, r.true_class, m.class_a, m.class_b,
         list_reduce(list_transform(list_zip(m.weights, r.x), lambda t: t[1] * t[2]), lambda a, b: a + b) + m.intercept AS margin
  FROM r JOIN m ON TRUE
), v AS (
  SELECT row_id, true_class, CASE WHEN margin > 0 THEN class_a ELSE class_b END AS cls, count(*) AS votes FROM mg GROUP BY ALL
), p AS (
  SELECT row_id, any_value(true_class) AS true_class, arg_max(cls, votes * 1000 - cls) AS predicted_class FROM v GROUP BY row_id
)
SELECT CAST(true_class AS BIGINT) AS true_class, CAST(predicted_class AS BIGINT) AS predicted_class, count(*) AS rows
FROM p GROUP BY ALL
