SELECT CAST(date_trunc('week', listed_at) AS DATE) AS week_start,
       CASE WHEN is_valid THEN ndc[:5] END AS labeler,
       count(*) AS n_rows,
       count(DISTINCT ndc) FILTER (is_valid) AS n_ndcs
FROM drug_package
LEFT JOIN conformed_codes ON raw = ndcpackagecode
WHERE listed_at IS NOT NULL
GROUP BY ALL
