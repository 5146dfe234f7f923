-- Each concept's first edge of every kind.
SELECT rela, rxcui1, rxcui2
FROM concept_relation
WHERE sab = 'RXNORM' AND rxcui1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rela, rxcui1 ORDER BY relation_row) = 1
