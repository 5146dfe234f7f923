SELECT *,
       payment_limit / previous_limit AS change_ratio,
       rank() OVER (PARTITION BY effective_date ORDER BY payment_limit / previous_limit DESC) AS rise_rank
FROM (
    SELECT hcpcs_code, effective_date, lag(effective_date) OVER quarters AS previous_date,
           payment_limit, lag(payment_limit) OVER quarters AS previous_limit
    FROM upsert_payment_limits
    WHERE isfinite(payment_limit) AND payment_limit > 0
    WINDOW quarters AS (PARTITION BY hcpcs_code ORDER BY effective_date)
)
WHERE previous_date IS NOT NULL
