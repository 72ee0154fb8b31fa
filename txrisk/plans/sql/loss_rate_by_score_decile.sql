-- Per fixed-width score bucket of labelled decisions: counts, fraud rate, money and confirmed fraud money.
SELECT CAST(FLOOR(LEAST(fraud_score * 10.0D, 9.0D)) AS INT) AS score_decile,
       COUNT(*) AS transaction_count,
       COUNT_IF(is_actual_fraud) AS confirmed_fraud_count,
       ROUND(COUNT_IF(is_actual_fraud) * 100.0D / COUNT(*), 2) AS fraud_rate_pct,
       CAST(ROUND(SUM(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_amount,
       CAST(ROUND(COALESCE(SUM(CASE WHEN is_actual_fraud THEN CAST(amount AS DECIMAL(38, 10)) END), 0), 2) AS DOUBLE)
         AS confirmed_fraud_amount
FROM decisions
WHERE is_actual_fraud IS NOT NULL
GROUP BY 1
ORDER BY 1
