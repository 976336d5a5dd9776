"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

CONFUSION_MATRIX_SQL = """
SELECT m.model, c.a AS actual, c.p AS predicted,
       (SELECT count(*) FROM classifier_scores s WHERE s.model = m.model AND s.actual = c.a
          AND s.predicted = c.p)::BIGINT AS count
FROM (SELECT DISTINCT model FROM classifier_scores) m, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(a, p)"""

ACCURACY_SCORE_SQL = """
SELECT model, count(*)::BIGINT AS n, count(*) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       (count(*) FILTER (WHERE actual = predicted))::DOUBLE / count(*) AS accuracy
FROM classifier_scores GROUP BY model"""

_COUNTS = """
cc AS (SELECT model, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
              count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
              count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
              count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp
       FROM classifier_scores GROUP BY model),
prf AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0e0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
               CASE WHEN tp + fn = 0 THEN 0.0e0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM cc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0e0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM prf)"""

PRECISION_RECALL_F1_SQL = "WITH " + _COUNTS + " SELECT model, precision, recall, f1 FROM f"

_AUC = """
sc AS (SELECT model, score, count(*) FILTER (WHERE actual = 1) AS pos,
              count(*) FILTER (WHERE actual <> 1) AS neg FROM classifier_scores GROUP BY model, score),
ab AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY model ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM sc),
auc AS (SELECT model, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(neg * (above + pos / 2.0e0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
        FROM ab GROUP BY model)"""

ROC_AUC_SQL = "WITH " + _AUC + " SELECT * FROM auc"

ROC_CURVE_POINTS_SQL = """
WITH sc AS (SELECT model, score, count(*) FILTER (WHERE actual = 1) AS pos,
                   count(*) FILTER (WHERE actual <> 1) AS neg FROM classifier_scores GROUP BY model, score),
pts AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N,
               lead(pos) OVER (PARTITION BY model ORDER BY score DESC) AS npos,
               lead(neg) OVER (PARTITION BY model ORDER BY score DESC) AS nneg,
               row_number() OVER (PARTITION BY model ORDER BY score DESC) AS rn
        FROM sc WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT model, score AS threshold, fp, tp, P, N FROM pts
         WHERE rn = 1 OR npos IS NULL OR NOT (npos = pos AND nneg = neg)
         UNION ALL SELECT model, NULL, 0, 0, P, N FROM pts WHERE rn = 1)
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY threshold DESC NULLS FIRST) - 1)::INTEGER AS point,
       threshold, CASE WHEN N = 0 THEN NULL ELSE fp::DOUBLE / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS tpr
FROM kept"""

REGRESSION_METRICS_SQL = """
SELECT model, count(*)::BIGINT AS n, avg(abs(predicted - actual)) AS mae,
       avg((predicted - actual) * (predicted - actual)) AS mse,
       sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((predicted - actual) * (predicted - actual))
            / (var_pop(actual) * count(*)) END AS r2
FROM regressor_predictions GROUP BY model"""

_COMPARE_CLF = _COUNTS + "," + _AUC + """,
cmp AS (SELECT f.model, c.declared_order, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
               round(100.0e0 * (tn + tp) / (tn + fp + fn + tp), 1) AS accuracy,
               round(100.0e0 * precision, 1) AS precision, round(100.0e0 * recall, 1) AS recall,
               round(100.0e0 * f1, 1) AS f1, round(auc.roc_auc, 3) AS roc_auc
        FROM f LEFT JOIN auc USING (model) LEFT JOIN model_catalog c USING (model))"""

COMPARE_CLASSIFIERS_SQL = "WITH " + _COMPARE_CLF + " SELECT * FROM cmp"

_COMPARE_REG = """
rm AS (SELECT model, avg(abs(predicted - actual)) AS mae,
              avg((predicted - actual) * (predicted - actual)) AS mse,
              CASE WHEN var_pop(actual) > 0 THEN 1 - sum((predicted - actual) * (predicted - actual))
                   / (var_pop(actual) * count(*)) END AS r2
       FROM regressor_predictions GROUP BY model),
rcmp AS (SELECT rm.model, c.declared_order, round(mae, 2) AS mae, round(mse, 2) AS mse,
                round(sqrt(mse), 2) AS rmse, round(r2, 3) AS r2
         FROM rm LEFT JOIN model_catalog c USING (model))"""

COMPARE_REGRESSORS_SQL = "WITH " + _COMPARE_REG + " SELECT * FROM rcmp"

BEST_MODEL_SQL = "WITH " + _COMPARE_CLF + "," + _COMPARE_REG + """
(SELECT 'classification' AS task, model, 'f1' AS metric, f1 AS value FROM cmp
 ORDER BY f1 DESC, declared_order NULLS LAST, model LIMIT 1)
UNION ALL
(SELECT 'regression', model, 'r2', r2 FROM rcmp WHERE r2 IS NOT NULL
 ORDER BY r2 DESC, declared_order NULLS LAST, model LIMIT 1)"""

PREDICTED_VS_ACTUAL_SQL = """
SELECT p.model, p.EmployeeID, p.actual, p.predicted, r.lo AS range_low, r.hi AS range_high
FROM regressor_predictions p JOIN (SELECT model, min(least(actual, predicted)) AS lo,
  max(greatest(actual, predicted)) AS hi FROM regressor_predictions GROUP BY model) r USING (model)"""

FEATURE_IMPORTANCES_TOP_SQL = """
SELECT model, rank::INTEGER AS rank, feature, round(weight, 3) AS importance FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY weight DESC, feature) AS rank
  FROM model_weights WHERE kind = 'importance') WHERE rank <= 8"""

COEFFICIENTS_TOP_SQL = """
SELECT model, 'top' AS "end", rank::INTEGER AS rank, feature, round(weight, 1) AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY weight DESC, feature) AS rank
  FROM model_weights WHERE kind = 'coefficient') WHERE rank <= 6
UNION ALL
SELECT model, 'bottom', rank::INTEGER, feature, round(weight, 1) FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY weight ASC, feature) AS rank
  FROM model_weights WHERE kind = 'coefficient') WHERE rank <= 4
UNION ALL
SELECT model, 'intercept', 1, '(intercept)', round(weight, 2) FROM model_weights
WHERE kind = 'intercept' AND model IN (SELECT model FROM model_weights WHERE kind = 'coefficient')"""
