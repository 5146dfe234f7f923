SELECT effective_start_date, hcpcs_code, ndc, count(*) AS n_rows
FROM merge_pricing
WHERE hcpcs_code NOT LIKE 'Q%' AND (ndc IS NULL OR NOT regexp_full_match(ndc, '\d{5}-\d{4}-\d{2}'))
GROUP BY ALL
