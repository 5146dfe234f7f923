WITH links AS (
    SELECT c.ndc, list(DISTINCT rxcui) AS concepts
    FROM ndc_map
    JOIN conformed_codes AS c ON raw = ndc_map.ndc
    WHERE c.ndc IS NOT NULL AND rxcui IS NOT NULL
    GROUP BY c.ndc
)
SELECT ndc, rxcui, current_rxcui, coalesce(list_contains(concepts, current_rxcui), false) AS already_linked
FROM (SELECT *, unnest(concepts) AS rxcui FROM links)
JOIN current_concepts USING (rxcui)
