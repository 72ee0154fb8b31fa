-- Pending review cases, oldest first, with hours waited at :as_of (epoch seconds).
SELECT id, transaction_id, ROUND((:as_of - created_at) / 3600.0D, 1) AS hours_pending, amount, fraud_score, reason_codes
FROM decisions
WHERE pending
ORDER BY created_at, id
