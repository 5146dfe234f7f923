SELECT ndc, equivalence_code, unit_price,
       first_value(ndc) OVER by_price AS cheapest_ndc,
       first_value(unit_price) OVER by_price AS cheapest_unit_price,
       cheapest_unit_price / unit_price AS price_ratio,
       count(*) OVER (PARTITION BY equivalence_code) AS n_priced
FROM package_prices
JOIN current_packages USING (ndc)
WHERE effective_date = (SELECT max(effective_date) FROM billing_crosswalk)
WINDOW by_price AS (PARTITION BY equivalence_code ORDER BY unit_price, ndc)
