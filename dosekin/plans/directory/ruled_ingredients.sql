-- Each ingredient with the ids of the rules that win for it.
SELECT i.*, substancename,
       min(rule_id) FILTER (rule_kind = 'strength' AND from_value = strength_value) AS strength_rule,
       min(rule_id) FILTER (rule_kind = 'denominator' AND from_value = denominator_count)
           AS denominator_rule,
       min(rule_id) FILTER (
           rule_kind = 'unit' AND from_unit = numerator_unit AND from_unit NOT IN ('g', 'ug')
       ) AS unit_rule
FROM ingredient_strengths AS i
JOIN drug_product USING (product_row)
LEFT JOIN substance_rule
    ON applies_to = substancename AND to_value IS NOT NULL AND denominator_unit IS NOT NULL
GROUP BY ALL
