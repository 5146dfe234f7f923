-- Each listing counts the earlier listings that it pairs with.
SELECT dosage_route,
       count(*) AS n_packages,
       CAST(sum(in_built) AS BIGINT) AS built_pairs,
       CAST(sum(in_published) AS BIGINT) AS published_pairs,
       CAST(sum(in_both) AS BIGINT) AS both_pairs,
       both_pairs / nullif(published_pairs, 0) AS kept_share,
       both_pairs / nullif(built_pairs, 0) AS confirmed_share
FROM (
    SELECT dosage_route,
           row_number() OVER (PARTITION BY dosage_route, equivalence_key) - 1 AS in_built,
           row_number() OVER (PARTITION BY dosage_route, equivalence_code) - 1 AS in_published,
           row_number() OVER (PARTITION BY dosage_route, equivalence_key, equivalence_code) - 1 AS in_both
    FROM keyed_listings
    JOIN current_packages USING (ndc)
)
GROUP BY dosage_route
