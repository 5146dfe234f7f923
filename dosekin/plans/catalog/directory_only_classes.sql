-- DuckDB has no SHAKE-256: the caller supplies short_code(key).
SELECT equivalence_key, short_code(equivalence_key) AS equivalence_code,
       count(*) AS n_packages, count(DISTINCT supplier) AS n_suppliers
FROM (
    SELECT supplier,
           coalesce(substance, 'nan') || coalesce(form_class, 'nan') || before_form
           || if(title = 'Auto-Injector', title, '') || after_form AS equivalence_key
    FROM conform_directory
    JOIN classify_form USING (ndc)
    JOIN key_endings USING (ndc)
    LEFT JOIN title_cased ON raw = container
)
WHERE equivalence_key IS NOT NULL
GROUP BY equivalence_key
