SELECT ingredient_rxcui, ingredient,
       count(DISTINCT p.ndc) AS n_packages,
       count(DISTINCT equivalence_code) AS n_classes,
       count(DISTINCT supplier) AS n_suppliers
FROM concept_ingredients
JOIN ndc_map USING (rxcui)
JOIN conformed_codes AS c ON raw = ndc_map.ndc
JOIN current_packages AS p ON p.ndc = c.ndc
GROUP BY ALL
