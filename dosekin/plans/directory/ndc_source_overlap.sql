WITH sources AS (
    SELECT ndc, list(source) AS sources
    FROM (
        SELECT 'directory' AS source, ndcpackagecode AS raw FROM drug_package
        UNION SELECT 'terminology', ndc FROM ndc_map
        UNION SELECT 'catalog', ndc FROM latest_catalog
        UNION SELECT 'crosswalk', ndc FROM stripped_crosswalk
    )
    JOIN conformed_codes USING (raw)
    WHERE is_valid
    GROUP BY ndc
)
SELECT list_contains(sources, 'directory') AS in_directory,
       list_contains(sources, 'terminology') AS in_terminology,
       list_contains(sources, 'catalog') AS in_catalog,
       list_contains(sources, 'crosswalk') AS in_crosswalk,
       count(*) AS n_ndcs
FROM sources
GROUP BY ALL
