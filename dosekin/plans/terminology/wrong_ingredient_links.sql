WITH worded AS (
    SELECT ndc, rxcui, substance, chosen, support, ingredient,
           [lower(word) FOR word IN regexp_extract_all(substance, '[A-Za-z0-9]+')] AS label_words,
           [lower(word) FOR word IN regexp_extract_all(ingredient, '[A-Za-z0-9]+')] AS own_words
    FROM concept_candidates
    JOIN conform_directory USING (ndc)
    JOIN concept_ingredients USING (rxcui)
), checked AS (
    SELECT ndc, rxcui, substance, chosen, support,
           list(DISTINCT ingredient ORDER BY ingredient) FILTER (NOT list_has_all(label_words, own_words))
               AS foreign_ingredients
    FROM worded
    WHERE len(label_words) > 0 AND len(own_words) > 0
    GROUP BY ALL
), better AS (
    SELECT ndc, first(rxcui ORDER BY support DESC, rxcui) AS better_rxcui
    FROM checked WHERE foreign_ingredients IS NULL GROUP BY ndc
)
SELECT ndc, rxcui, substance, chosen, foreign_ingredients, better_rxcui
FROM checked LEFT JOIN better USING (ndc)
WHERE foreign_ingredients IS NOT NULL
