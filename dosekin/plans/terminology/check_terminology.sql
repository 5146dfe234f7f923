WITH edges AS (
    SELECT rela, rxcui1, rxcui2,
           rxcui1 IS NOT NULL AND rxcui2 IS NOT NULL AS complete,
           count(DISTINCT rxcui2) OVER (PARTITION BY rela, rxcui1) AS n_targets,
           rxcui2 IN (SELECT rxcui FROM concept_name WHERE sab = 'RXNORM' AND str IS NOT NULL) AS named
    FROM concept_relation
    WHERE sab = 'RXNORM' AND rela IN ('dose_form_of', 'inverse_isa', 'tradename_of')
)
SELECT rela,
       count(*) AS n_rows,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(DISTINCT (rxcui1, rxcui2)) FILTER (complete) AS n_edges,
       count(DISTINCT rxcui1) FILTER (n_targets > 1) AS n_ambiguous,
       count(DISTINCT (rxcui1, rxcui2)) FILTER (complete AND NOT named) AS n_unnamed
FROM edges
GROUP BY rela
