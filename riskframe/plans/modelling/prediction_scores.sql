-- The confusion matrix and scores of each stored model.
SELECT
    model,
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label <> 1) AS fp,
    count(*) FILTER (prediction <> 1 AND label = 1) AS fn,
    count(*) FILTER (prediction <> 1 AND label <> 1) AS tn,
    CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision_score,
    CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fn) END AS recall_score,
    CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fn + fp) END AS f1,
    CASE WHEN tp = 0 THEN 0 ELSE 5 * tp / (5 * tp + fn + 4 * fp) END AS f05
FROM model_predictions
GROUP BY model
