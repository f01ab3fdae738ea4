-- The confusion matrix and scores of each voting rule.
-- uses: ensemble_votes
SELECT
    voting,
    count(*) FILTER (called = 1 AND label = 1) AS tp,
    count(*) FILTER (called = 1 AND label <> 1) AS fp,
    count(*) FILTER (called = 0 AND label = 1) AS fn,
    count(*) FILTER (called = 0 AND label <> 1) AS tn,
    CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision_score,
    CASE WHEN tp = 0 THEN 0 ELSE tp / (tp + fn) END AS recall_score,
    CASE WHEN tp = 0 THEN 0 ELSE 5 * tp / (5 * tp + fn + 4 * fp) END AS f05
FROM (VALUES ('majority_vote'), ('any_vote'), ('majority_vote_no_under'), ('any_vote_no_under')) AS rules (voting)
LEFT JOIN (
    UNPIVOT ensemble_votes ON majority_vote, any_vote, majority_vote_no_under, any_vote_no_under
    INTO NAME voting VALUE called
) USING (voting)
GROUP BY voting
