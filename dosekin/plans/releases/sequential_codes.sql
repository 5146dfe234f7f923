SELECT equivalence_code,
       row_number() OVER (ORDER BY min(release_date), equivalence_code) AS numeric_code,
       min(release_date) AS first_release,
       max(release_date) = (SELECT max(release_date) FROM catalog_release) AS is_current
FROM catalog_release
WHERE equivalence_code IS NOT NULL
GROUP BY equivalence_code
