SELECT *, count(*) OVER (PARTITION BY ndc) AS n_changes
FROM (
    SELECT ndc, release_date AS changed_on,
           lag(equivalence_code) OVER (PARTITION BY ndc ORDER BY release_date) AS old_code,
           equivalence_code AS new_code
    FROM catalog_release
    WHERE equivalence_code IS NOT NULL
)
WHERE old_code <> new_code
QUALIFY changed_on = max(changed_on) OVER (PARTITION BY ndc)
