SELECT hcpcs_code, effective_date, limit_row, payment_limit,
       count(*) OVER (PARTITION BY hcpcs_code, effective_date) AS n_postings
FROM billing_limit
WHERE hcpcs_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hcpcs_code, effective_date ORDER BY posted_at DESC NULLS LAST, limit_row DESC
) = 1
