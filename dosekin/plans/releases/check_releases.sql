SELECT release_date,
       count(*) AS n_rows,
       count(DISTINCT ndc) AS n_packages,
       count(DISTINCT equivalence_code) AS n_classes,
       count(DISTINCT ndc) FILTER (NOT regexp_full_match(ndc, '\d{5}-\d{4}-\d{2}')) AS n_bad_ndcs,
       count(DISTINCT ndc) FILTER (equivalence_code IS NULL) AS n_uncoded,
       count(DISTINCT ndc) FILTER (NOT regexp_full_match(equivalence_code, '[0-9a-hjkmnp-tv-z]{1,7}'))
           AS n_bad_codes,
       count(DISTINCT ndc) FILTER (description IS NULL OR description = '') AS n_undescribed
FROM catalog_release
GROUP BY release_date
