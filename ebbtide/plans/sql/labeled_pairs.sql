-- The probability and label of every account that has both.
SELECT churn_prob, is_churn FROM $risk_score_bands JOIN $current_labels USING (msno)
