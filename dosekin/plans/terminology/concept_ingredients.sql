WITH RECURSIVE edges AS (
    SELECT DISTINCT rxcui1, rxcui2
    FROM concept_relation
    WHERE sab = 'RXNORM' AND rxcui2 IS NOT NULL
      AND rela IN ('has_tradename', 'constitutes', 'ingredient_of', 'reformulation_of')
), reached (origin, node, distance) USING KEY (origin, node) AS (
    SELECT DISTINCT rxcui, rxcui, 0 FROM ndc_map WHERE rxcui IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.origin, rxcui2, r.distance + 1
    FROM reached AS r
    JOIN edges ON rxcui1 = r.node
    ANTI JOIN recurring.reached AS known ON known.origin = r.origin AND known.node = rxcui2
)
SELECT origin AS rxcui, node AS ingredient_rxcui, str AS ingredient, distance
FROM reached
JOIN first_names ON first_names.rxcui = node AND tty = 'IN'
