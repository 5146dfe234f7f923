-- Works in whole hundredths, which suits amounts below 10^13.
WITH rounded AS (
    SELECT *,
           CAST(replace(printf('%.2f', amount), '.', '') AS BIGINT) AS cents,
           rtrim(CAST(cents AS VARCHAR), '0') AS digits,
           digits LIKE '%9' AND (digits <> '9' OR cents < 100) AS raised,
           cents + if(raised, cents // CAST(digits AS BIGINT), 0) AS snapped
    FROM amount_per_container
    JOIN listed_ingredients USING (ndc, ingredient_no, scaled)
), printed AS (
    SELECT *,
           CASE
               WHEN denominator_unit IS NULL THEN CAST(amount AS VARCHAR)
               WHEN NOT raised AND NOT scaled AND strength_rule IS NOT NULL
                   AND corrected_value = floor(corrected_value) AND factor IN (1, 1000)
                   AND numerator_count IS NULL AND denominator_count IS NULL
                   THEN CAST(snapped // 100 AS VARCHAR)
               ELSE regexp_replace(printf('%d.%02d', snapped // 100, snapped % 100), '0$', '')
           END AS text
    FROM rounded
)
SELECT ndc,
       CASE WHEN usable THEN texts END AS strength_key,
       CASE WHEN usable THEN units END AS unit_text
FROM (
    SELECT ndc,
           bool_and(amount IS NOT NULL AND packaging IS NOT NULL) AS usable,
           string_agg(text, '; ' ORDER BY ingredient_no) AS texts,
           string_agg(amount_unit, '; ' ORDER BY ingredient_no) AS units
    FROM printed
    GROUP BY ndc
)
