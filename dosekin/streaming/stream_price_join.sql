SELECT effective_date, hcpcs_code, ndc, limit_row, payment_limit, asp
FROM stripped_crosswalk
JOIN sales_prices USING (hcpcs_code, effective_date)
