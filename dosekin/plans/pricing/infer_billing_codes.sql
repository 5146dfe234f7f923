WITH billed AS (
    SELECT DISTINCT ndc, equivalence_code, hcpcs_code
    FROM stripped_crosswalk
    JOIN current_packages USING (ndc)
    WHERE effective_date = (SELECT max(effective_date) FROM billing_crosswalk)
      AND hcpcs_code <> '' AND ndc <> ''
), votes AS (
    SELECT DISTINCT equivalence_code, hcpcs_code,
           count(*) OVER (PARTITION BY equivalence_code, hcpcs_code) AS n_votes,
           count(DISTINCT ndc) OVER (PARTITION BY equivalence_code) AS n_linked
    FROM billed
)
SELECT ndc, equivalence_code, hcpcs_code, n_votes, n_linked, n_votes / n_linked AS confidence
FROM current_packages
JOIN votes USING (equivalence_code)
WHERE ndc NOT IN (SELECT ndc FROM billed)
QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY n_votes DESC, hcpcs_code) = 1
