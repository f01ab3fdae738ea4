-- Each stored model at three thresholds.
WITH calls AS (
    SELECT *, probability > threshold AND NOT isnan(probability) AS delay_called
    FROM (SELECT *, unnest([0.3, 0.5, 0.8]::DOUBLE[]) AS threshold FROM model_predictions)
),
scored AS (
    SELECT
        model,
        threshold,
        count(*) FILTER (delay_called AND label = 1) AS tp,
        count(*) FILTER (delay_called AND label <> 1) AS fp,
        count(*) FILTER (NOT delay_called AND label = 1) AS fn,
        count(*) FILTER (NOT delay_called AND label <> 1) AS tn,
        CASE WHEN tp = 0 THEN 0 ELSE 5 * tp / (5 * tp + fn + 4 * fp) END AS f05
    FROM calls
    GROUP BY model, threshold
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f05 DESC, threshold) = 1 AS is_best FROM scored
