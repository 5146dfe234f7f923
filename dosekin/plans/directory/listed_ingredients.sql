-- Each listing's ingredients with everything that goes into their amounts.
WITH joined AS (
    SELECT ndc, packaging, substance, r.*, c.* EXCLUDE (product_row, ingredient_no), fill_amount,
           coalesce(denominator_unit = fill_unit AND fill_amount <> 0, false) AS scaled
    FROM conform_directory
    JOIN extract_fill USING (package_row)
    JOIN ruled_ingredients AS r USING (product_row)
    JOIN convert_strength_units AS c USING (product_row, ingredient_no)
)
SELECT joined.*, rule_id AS fill_rule,
       CASE WHEN scaled THEN coalesce(to_value, fill_amount) ELSE 1 END AS content
FROM joined
LEFT JOIN substance_rule
    ON applies_to = substance AND from_value = fill_amount
    AND rule_kind = 'fill' AND to_value IS NOT NULL AND scaled
QUALIFY row_number() OVER (PARTITION BY ndc, ingredient_no ORDER BY rule_id) = 1
