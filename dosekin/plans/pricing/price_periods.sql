WITH quarters AS (
    SELECT effective_date, row_number() OVER in_order AS quarter_no,
           lead(effective_date) OVER in_order - 1 AS last_day
    FROM (SELECT DISTINCT effective_date FROM billing_limit)
    WINDOW in_order AS (ORDER BY effective_date)
)
SELECT hcpcs_code, min(effective_date) AS effective_start_date,
       last(last_day ORDER BY quarter_no) AS effective_end_date, payment_limit
FROM (
    SELECT *, quarter_no - row_number() OVER (PARTITION BY hcpcs_code, payment_limit ORDER BY quarter_no) AS run
    FROM upsert_payment_limits
    JOIN quarters USING (effective_date)
    WHERE isfinite(payment_limit)
)
GROUP BY hcpcs_code, payment_limit, run
