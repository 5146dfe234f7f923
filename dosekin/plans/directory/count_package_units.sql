WITH judged AS (
    SELECT *,
           container = lag(item, 1, container) OVER (PARTITION BY package_row ORDER BY level_no)
           AND item NOT IN ('mL', 'L', 'g', 'mg')
           AND quantity_text NOT LIKE '%.%' AS counts
    FROM package_levels
), chain AS (
    SELECT * FROM judged
    QUALIFY bool_and(counts) OVER (PARTITION BY package_row ORDER BY level_no)
), products AS (
    SELECT package_row, product(quantity) AS rough, list(TRY_CAST(quantity_text AS HUGEINT)) AS factors
    FROM chain
    GROUP BY package_row
)
SELECT package_row,
       CASE
           WHEN packagedescription IS NULL OR rough > 1e19 THEN NULL
           WHEN rough IS NULL THEN 1
           WHEN rough = 0 THEN 0
           ELSE TRY_CAST(list_reduce(factors, lambda a, b: a * b) AS BIGINT)
       END AS package_count
FROM drug_package
LEFT JOIN products USING (package_row)
