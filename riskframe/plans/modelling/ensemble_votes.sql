-- The votes of the eight models on the rows they all share.
SELECT
    row_index,
    label,
    (count(*) FILTER (prediction = 1))::INTEGER AS votes,
    (count(*) FILTER (prediction = 1 AND NOT ends_with(model, '_under')))::INTEGER AS votes_no_under,
    (votes >= 4)::DOUBLE AS majority_vote,
    (votes >= 1)::DOUBLE AS any_vote,
    (votes_no_under >= 2)::DOUBLE AS majority_vote_no_under,
    (votes_no_under >= 1)::DOUBLE AS any_vote_no_under
FROM model_predictions
WHERE model IN ('lr', 'rf', 'gbt', 'mlpc', 'lr_under', 'rf_under', 'gbt_under', 'mlpc_under')
GROUP BY row_index, label
HAVING count(DISTINCT model) = 8
