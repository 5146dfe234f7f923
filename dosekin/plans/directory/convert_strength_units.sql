SELECT product_row, ingredient_no,
       coalesce(s.to_value, strength_value) AS corrected_value,
       coalesce(d.to_value, denominator_count) AS corrected_denominator,
       CASE
           WHEN denominator_unit IS NULL THEN 1
           WHEN numerator_unit = 'g' THEN 1000
           WHEN numerator_unit = 'ug' THEN 1e-3
           ELSE coalesce(u.to_value, 1)
       END AS factor,
       CASE
           WHEN denominator_unit IS NOT NULL AND numerator_unit IN ('g', 'ug') THEN 'mg'
           ELSE coalesce(u.to_unit, numerator_unit)
       END AS converted_unit
FROM ruled_ingredients
LEFT JOIN substance_rule AS s ON s.rule_id = strength_rule
LEFT JOIN substance_rule AS d ON d.rule_id = denominator_rule
LEFT JOIN substance_rule AS u ON u.rule_id = unit_rule
