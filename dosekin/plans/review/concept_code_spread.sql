SELECT rxcui,
       count(*) AS n_packages,
       count(DISTINCT equivalence_key) AS n_classes,
       count(DISTINCT strength_key) AS n_strengths,
       count(DISTINCT dosage_form) AS n_dosage_forms,
       first(equivalence_key ORDER BY class_size DESC, equivalence_key) AS main_key,
       max(class_size) / count(*) AS main_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY rxcui, equivalence_key) AS class_size
    FROM keyed_listings
    JOIN strength_signature USING (ndc)
    WHERE rxcui IS NOT NULL
)
GROUP BY rxcui
HAVING n_classes > 1
