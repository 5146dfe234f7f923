WITH own AS (
    SELECT ndc, rxcui, form_class, strength_key, lower(brand) AS brand, substance
    FROM conform_directory
    JOIN classify_form USING (ndc)
    JOIN strength_signature USING (ndc)
    LEFT JOIN (FROM concept_candidates WHERE chosen) USING (ndc)
), by_brand AS (
    SELECT * EXCLUDE (votes),
           first_value(rxcui) OVER (
               PARTITION BY form_class, strength_key, brand ORDER BY votes DESC, rxcui
           ) AS brand_rxcui
    FROM (
        SELECT *, count(rxcui) OVER (PARTITION BY rxcui) AS votes
        FROM own
        WHERE strength_key IS NOT NULL
    )
), by_substance AS (
    SELECT ndc, brand_rxcui,
           first_value(brand_rxcui) OVER (
               PARTITION BY form_class, strength_key, substance ORDER BY votes DESC, brand_rxcui
           ) AS substance_rxcui,
           CASE
               WHEN rxcui IS NULL THEN substance_rxcui
               WHEN rxcui % 10 = 9 AND substance_rxcui // 10 = rxcui // 10 + 1 THEN substance_rxcui
               ELSE rxcui
           END AS resolved_rxcui
    FROM (SELECT *, count(brand_rxcui) OVER (PARTITION BY brand_rxcui) AS votes FROM by_brand)
)
SELECT ndc, rxcui, brand_rxcui, substance_rxcui, resolved_rxcui, resolved_rxcui // 10 AS concept_bucket
FROM own
LEFT JOIN by_substance USING (ndc)
