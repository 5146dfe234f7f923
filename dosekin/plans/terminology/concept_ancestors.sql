WITH RECURSIVE edges AS (
    SELECT DISTINCT rxcui1, rxcui2 FROM concept_relation WHERE rela = 'inverse_isa' AND rxcui1 <> rxcui2
), reached (rxcui, ancestor_rxcui, distance) USING KEY (rxcui, ancestor_rxcui) AS (
    SELECT rxcui1, rxcui2, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.rxcui, rxcui2, r.distance + 1
    FROM reached AS r
    JOIN edges ON rxcui1 = r.ancestor_rxcui
    ANTI JOIN recurring.reached AS known ON known.rxcui = r.rxcui AND known.ancestor_rxcui = rxcui2
)
SELECT * FROM reached WHERE rxcui <> ancestor_rxcui
