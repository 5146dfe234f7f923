SELECT hcpcs_code, description, ndc, drug_name, pkg_size, pkg_qty, billing_units_per_package,
       payment_limit, asp, si AS status_indicator, effective_date AS effective_start_date
FROM stripped_crosswalk
JOIN sales_prices USING (hcpcs_code, effective_date)
LEFT JOIN billing_status USING (hcpcs_code, effective_date)
