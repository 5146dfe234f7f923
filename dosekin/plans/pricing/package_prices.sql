SELECT effective_date, ndc, hcpcs_code,
       payment_limit * billing_units_per_package AS package_price,
       package_price / (pkg_size * pkg_qty) AS unit_price,
       count(DISTINCT hcpcs_code) OVER (PARTITION BY effective_date, ndc) AS n_billing_codes
FROM stripped_crosswalk
JOIN upsert_payment_limits USING (hcpcs_code, effective_date)
WHERE ndc <> ''
  AND len(list_filter(
      [payment_limit, billing_units_per_package, pkg_size, pkg_qty], lambda x: isfinite(x) AND x > 0
  )) = 4
QUALIFY row_number() OVER (PARTITION BY effective_date, ndc ORDER BY unit_price, hcpcs_code, package_price) = 1
