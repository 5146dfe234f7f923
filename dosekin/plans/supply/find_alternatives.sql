WITH offers AS (
    SELECT equivalence_code, supplier, count(*) AS n, min(ndc) AS first_ndc
    FROM current_packages
    GROUP BY ALL
), rivals AS (
    SELECT own.equivalence_code, own.supplier,
           CAST(coalesce(sum(other.n), 0) AS BIGINT) AS n_alternatives,
           count(other.supplier) AS n_other_suppliers,
           coalesce(min(other.first_ndc, 5), []) AS alternatives
    FROM offers AS own
    LEFT JOIN (FROM offers WHERE supplier IS NOT NULL) AS other
        ON other.equivalence_code = own.equivalence_code AND other.supplier IS DISTINCT FROM own.supplier
    GROUP BY ALL
)
SELECT ndc, p.equivalence_code, n_alternatives, n_other_suppliers, alternatives
FROM current_packages AS p
JOIN rivals AS r ON r.equivalence_code = p.equivalence_code AND r.supplier IS NOT DISTINCT FROM p.supplier
