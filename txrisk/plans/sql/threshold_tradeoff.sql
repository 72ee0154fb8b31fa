-- What declining at each candidate threshold would catch, miss and wrongly decline among labelled decisions.
-- One pass computes every threshold's counts as conditional aggregates; the row is then unpacked per threshold.
WITH a AS (
  SELECT COUNT(*) AS n,
         COUNT_IF(fraud_score >= 0.3D) AS d0,
         COUNT_IF(fraud_score >= 0.3D AND is_actual_fraud) AS c0,
         COUNT_IF(fraud_score < 0.3D AND is_actual_fraud) AS m0,
         COUNT_IF(fraud_score >= 0.3D AND NOT is_actual_fraud) AS f0,
         SUM(CASE WHEN fraud_score >= 0.3D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a0,
         COUNT_IF(fraud_score >= 0.4D) AS d1,
         COUNT_IF(fraud_score >= 0.4D AND is_actual_fraud) AS c1,
         COUNT_IF(fraud_score < 0.4D AND is_actual_fraud) AS m1,
         COUNT_IF(fraud_score >= 0.4D AND NOT is_actual_fraud) AS f1,
         SUM(CASE WHEN fraud_score >= 0.4D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a1,
         COUNT_IF(fraud_score >= 0.5D) AS d2,
         COUNT_IF(fraud_score >= 0.5D AND is_actual_fraud) AS c2,
         COUNT_IF(fraud_score < 0.5D AND is_actual_fraud) AS m2,
         COUNT_IF(fraud_score >= 0.5D AND NOT is_actual_fraud) AS f2,
         SUM(CASE WHEN fraud_score >= 0.5D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a2,
         COUNT_IF(fraud_score >= 0.6D) AS d3,
         COUNT_IF(fraud_score >= 0.6D AND is_actual_fraud) AS c3,
         COUNT_IF(fraud_score < 0.6D AND is_actual_fraud) AS m3,
         COUNT_IF(fraud_score >= 0.6D AND NOT is_actual_fraud) AS f3,
         SUM(CASE WHEN fraud_score >= 0.6D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a3,
         COUNT_IF(fraud_score >= 0.7D) AS d4,
         COUNT_IF(fraud_score >= 0.7D AND is_actual_fraud) AS c4,
         COUNT_IF(fraud_score < 0.7D AND is_actual_fraud) AS m4,
         COUNT_IF(fraud_score >= 0.7D AND NOT is_actual_fraud) AS f4,
         SUM(CASE WHEN fraud_score >= 0.7D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a4,
         COUNT_IF(fraud_score >= 0.8D) AS d5,
         COUNT_IF(fraud_score >= 0.8D AND is_actual_fraud) AS c5,
         COUNT_IF(fraud_score < 0.8D AND is_actual_fraud) AS m5,
         COUNT_IF(fraud_score >= 0.8D AND NOT is_actual_fraud) AS f5,
         SUM(CASE WHEN fraud_score >= 0.8D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a5,
         COUNT_IF(fraud_score >= 0.9D) AS d6,
         COUNT_IF(fraud_score >= 0.9D AND is_actual_fraud) AS c6,
         COUNT_IF(fraud_score < 0.9D AND is_actual_fraud) AS m6,
         COUNT_IF(fraud_score >= 0.9D AND NOT is_actual_fraud) AS f6,
         SUM(CASE WHEN fraud_score >= 0.9D AND NOT is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END) AS a6
  FROM decisions
  WHERE is_actual_fraud IS NOT NULL
)
SELECT inline(array(
    named_struct('threshold', 0.3D, 'would_decline_count', d0, 'fraud_caught', c0, 'fraud_missed', m0,
                 'false_declines', f0, 'false_decline_amount', CAST(ROUND(COALESCE(a0, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.4D, 'would_decline_count', d1, 'fraud_caught', c1, 'fraud_missed', m1,
                 'false_declines', f1, 'false_decline_amount', CAST(ROUND(COALESCE(a1, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.5D, 'would_decline_count', d2, 'fraud_caught', c2, 'fraud_missed', m2,
                 'false_declines', f2, 'false_decline_amount', CAST(ROUND(COALESCE(a2, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.6D, 'would_decline_count', d3, 'fraud_caught', c3, 'fraud_missed', m3,
                 'false_declines', f3, 'false_decline_amount', CAST(ROUND(COALESCE(a3, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.7D, 'would_decline_count', d4, 'fraud_caught', c4, 'fraud_missed', m4,
                 'false_declines', f4, 'false_decline_amount', CAST(ROUND(COALESCE(a4, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.8D, 'would_decline_count', d5, 'fraud_caught', c5, 'fraud_missed', m5,
                 'false_declines', f5, 'false_decline_amount', CAST(ROUND(COALESCE(a5, 0), 2) AS DOUBLE)),
    named_struct('threshold', 0.9D, 'would_decline_count', d6, 'fraud_caught', c6, 'fraud_missed', m6,
                 'false_declines', f6, 'false_decline_amount', CAST(ROUND(COALESCE(a6, 0), 2) AS DOUBLE))
))
FROM a
WHERE n > 0
