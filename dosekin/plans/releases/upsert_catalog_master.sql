SELECT DISTINCT ndc, equivalence_code, supplier, description, strength, measure,
       min(release_date) OVER package AS first_release,
       release_date AS last_release,
       count(DISTINCT release_date) OVER package AS n_releases,
       release_date = max(release_date) OVER () AS is_current
FROM catalog_release
WINDOW package AS (PARTITION BY ndc)
QUALIFY release_date = max(release_date) OVER package
