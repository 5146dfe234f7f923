WITH gone AS (
    SELECT ndc, release_date AS last_release, equivalence_code AS last_code, supplier
    FROM catalog_release
    WHERE equivalence_code IS NOT NULL AND ndc NOT IN (SELECT ndc FROM current_packages)
    QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY release_date DESC) = 1
)
SELECT gone.ndc, last_release, last_code,
       count(c.ndc) AS n_candidates,
       coalesce(min(c.ndc) FILTER (c.supplier = gone.supplier), min(c.ndc)) AS replacement_ndc,
       count(*) FILTER (c.supplier = gone.supplier) > 0 AS same_supplier
FROM gone
LEFT JOIN current_packages AS c ON c.equivalence_code = last_code
GROUP BY gone.ndc, last_release, last_code
