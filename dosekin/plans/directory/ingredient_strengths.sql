WITH pieces AS (
    SELECT product_row, generate_subscripts(strengths, 1) AS place,
           unnest(strengths) AS strength, unnest(units) AS unit
    FROM (
        SELECT product_row,
               string_split(coalesce(active_numerator_strength, '1'), ';') AS strengths,
               string_split(coalesce(active_ingred_unit, 'mL/mL'), ';') AS units
        FROM drug_product
    )
), matched AS (
    SELECT *,
           regexp_extract(
               regexp_replace(unit, '^\s+|\s+$', '', 'g'),
               '^(\d*\.?\d*)([^/]*)/(\d*\.?\d*)([^/]*)',
               ['n', 'numerator', 'd', 'denominator']
           ) AS part
    FROM pieces
    WHERE strength IS NOT NULL AND unit IS NOT NULL
)
SELECT product_row,
       CAST(place AS INTEGER) AS ingredient_no,
       TRY_CAST(regexp_extract(strength, '^\s*([\d.]+([eE][-+]?\d+)?)\s*$', 1) AS DOUBLE)
           AS strength_value,
       TRY_CAST(part.n AS DOUBLE) AS numerator_count,
       CASE WHEN unit LIKE '%/%' THEN part.numerator ELSE unit END AS numerator_unit,
       TRY_CAST(part.d AS DOUBLE) AS denominator_count,
       CASE WHEN unit LIKE '%/%' THEN part.denominator END AS denominator_unit
FROM matched
