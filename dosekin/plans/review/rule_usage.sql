WITH uses AS (
    SELECT ndc, product_row, unnest([strength_rule, denominator_rule, unit_rule, fill_rule]) AS rule_id
    FROM listed_ingredients
    UNION
    SELECT ndc, product_row, rule_id
    FROM conform_directory
    JOIN substance_rule ON rule_kind = 'brand' AND applies_to = lower(brand)
)
SELECT rule_id, rule_kind, count(ndc) AS n_packages, count(DISTINCT product_row) AS n_products
FROM substance_rule
LEFT JOIN uses USING (rule_id)
GROUP BY ALL
