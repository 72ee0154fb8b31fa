-- Per action: decisions, share of volume, money and mean fraud score, in funnel order.
SELECT action,
       CASE action WHEN 'approve' THEN 1 WHEN 'step_up_review' THEN 2 WHEN 'decline' THEN 3 ELSE 4 END AS funnel_order,
       COUNT(*) AS transaction_count,
       ROUND(COUNT(*) * 100.0D / SUM(COUNT(*)) OVER (), 2) AS pct_of_volume,
       CAST(ROUND(SUM(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_amount,
       ROUND(AVG(fraud_score), 4) AS avg_fraud_score
FROM decisions
GROUP BY action
ORDER BY funnel_order, action
