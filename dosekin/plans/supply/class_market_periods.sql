WITH spans AS (
    SELECT equivalence_code, ndc, package_row, startmarketingdate AS first_day,
           coalesce(endmarketingdate, DATE 'infinity') AS last_day
    FROM drug_package
    JOIN conformed_codes ON raw = ndcpackagecode
    JOIN current_packages USING (ndc)
    WHERE first_day <= last_day AND sample_package IS DISTINCT FROM 'Y'
), gaps AS (
    SELECT *,
           first_day - 1 > max(last_day) OVER (
               PARTITION BY equivalence_code ORDER BY first_day, package_row
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS after_gap
    FROM spans
), numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY equivalence_code ORDER BY first_day, package_row)
               AS period_no
    FROM gaps
)
SELECT equivalence_code, min(first_day) AS period_start,
       nullif(max(last_day), DATE 'infinity') AS period_end, count(DISTINCT ndc) AS n_packages
FROM numbered
GROUP BY equivalence_code, period_no
