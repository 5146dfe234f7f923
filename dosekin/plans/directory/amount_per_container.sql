SELECT ndc, ingredient_no, scaled,
       CASE WHEN isfinite(amount) THEN amount END AS amount,
       CASE
           WHEN denominator_unit IS NULL THEN converted_unit
           WHEN scaled THEN converted_unit || '/'
           ELSE converted_unit || '/' || denominator_unit
       END AS amount_unit
FROM (
    SELECT *,
           coalesce(numerator_count, 1) * (1 / nullif(coalesce(corrected_denominator, 1), 0)) AS ratio,
           (corrected_value * (factor * ratio)) * content AS amount
    FROM listed_ingredients
)
