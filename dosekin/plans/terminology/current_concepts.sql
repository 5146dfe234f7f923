WITH RECURSIVE successors AS (
    SELECT rxcui1 AS rxcui, arg_min(rxcui2, relation_row) AS successor
    FROM concept_relation
    WHERE sab = 'RXNORM' AND rela = 'reformulation_of' AND rxcui1 IS NOT NULL AND rxcui2 IS NOT NULL
    GROUP BY rxcui1
), ends AS (
    SELECT rxcui, successor AS current_rxcui, 1 AS n_steps
    FROM successors
    WHERE successor NOT IN (SELECT rxcui FROM successors)
    UNION ALL
    SELECT successors.rxcui, current_rxcui, n_steps + 1
    FROM successors
    JOIN ends ON ends.rxcui = successor
)
SELECT rxcui, current_rxcui, n_steps, n_steps IS NULL AS in_cycle
FROM successors
LEFT JOIN ends USING (rxcui)
