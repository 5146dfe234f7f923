WITH shares AS (
    SELECT equivalence_code, supplier,
           count(*) / sum(count(*)) OVER (PARTITION BY equivalence_code) AS share
    FROM current_packages
    WHERE supplier IS NOT NULL
    GROUP BY equivalence_code, supplier
)
SELECT equivalence_code, n_packages,
       count(supplier) AS n_suppliers,
       first(supplier ORDER BY share DESC, supplier) AS top_supplier,
       sum(share * share) AS concentration
FROM (SELECT equivalence_code, count(*) AS n_packages FROM current_packages GROUP BY ALL)
LEFT JOIN shares USING (equivalence_code)
GROUP BY ALL
