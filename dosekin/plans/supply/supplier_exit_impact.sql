SELECT supplier,
       count(*) AS n_packages,
       count(DISTINCT equivalence_code) AS n_classes,
       count(DISTINCT equivalence_code) FILTER (n_suppliers = 1) AS n_sole_classes,
       count(*) FILTER (n_suppliers = 1) AS n_stranded_packages,
       count(DISTINCT equivalence_code) FILTER (n_suppliers = 2) AS n_duopoly_classes
FROM (
    SELECT *, count(DISTINCT supplier) OVER (PARTITION BY equivalence_code) AS n_suppliers
    FROM current_packages
    WHERE supplier IS NOT NULL
)
GROUP BY supplier
