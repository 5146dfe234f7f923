SELECT origin, raw AS raw_ndc, ndc, is_valid, count(*) AS n_rows
FROM (
    SELECT 'directory' AS origin, ndcpackagecode AS raw FROM drug_package
    UNION ALL
    SELECT 'terminology', ndc FROM ndc_map
)
JOIN conformed_codes USING (raw)
GROUP BY ALL
