-- Each listing counts the earlier listings that it pairs with.
SELECT dosage_route,
       count(*) AS n_packages,
       CAST(sum(in_class) AS BIGINT) AS class_pairs,
       CAST(sum(in_concept) AS BIGINT) AS concept_pairs,
       CAST(sum(in_both) AS BIGINT) AS both_pairs,
       both_pairs / nullif(class_pairs, 0) AS coverage,
       both_pairs / nullif(concept_pairs, 0) AS correct_share
FROM (
    SELECT dosage_route,
           row_number() OVER (PARTITION BY dosage_route, equivalence_key) - 1 AS in_class,
           if(rxcui IS NULL, 0, row_number() OVER (PARTITION BY dosage_route, rxcui) - 1) AS in_concept,
           if(rxcui IS NULL, 0, row_number() OVER (PARTITION BY dosage_route, equivalence_key, rxcui) - 1)
               AS in_both
    FROM keyed_listings
)
GROUP BY dosage_route
