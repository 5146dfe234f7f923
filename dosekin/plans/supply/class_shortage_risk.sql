WITH spans AS (
    SELECT equivalence_code, ndc, supplier, coalesce(endmarketingdate, DATE 'infinity') AS last_day,
           release_date BETWEEN startmarketingdate AND last_day AS marketed, endmarketingdate IS NULL AS lasting
    FROM drug_package
    JOIN conformed_codes ON raw = ndcpackagecode
    JOIN current_packages USING (ndc)
    WHERE startmarketingdate <= last_day AND sample_package IS DISTINCT FROM 'Y'
), classes AS (
    SELECT equivalence_code,
           count(DISTINCT ndc) FILTER (marketed) AS n_packages_now,
           count(DISTINCT supplier) FILTER (marketed) AS n_suppliers_now,
           count(DISTINCT ndc) FILTER (lasting) AS n_packages_left,
           count(DISTINCT supplier) FILTER (lasting) AS n_suppliers_left,
           nullif(max(last_day), DATE 'infinity') AS supply_ends
    FROM spans
    GROUP BY equivalence_code
)
SELECT *, rank() OVER (ORDER BY n_suppliers_left, supply_ends NULLS LAST) AS risk_rank
FROM classes
WHERE n_packages_now > 0
