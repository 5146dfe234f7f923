WITH cells AS (
    FROM drug_product UNPIVOT INCLUDE NULLS (value FOR field IN (
        active_ingred_unit, active_numerator_strength, applicationnumber, deaschedule,
        dosageformname, labelername, nonproprietaryname, proprietaryname, routename, substancename
    ))
), differing AS (
    SELECT productndc, list(field ORDER BY field) AS differing_columns
    FROM (SELECT productndc, field FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY productndc
), versions AS (
    SELECT productndc, product_row, list(value ORDER BY field) AS content FROM cells GROUP BY ALL
)
SELECT productndc, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       min(product_row) AS kept_row, differing_columns
FROM versions
JOIN differing USING (productndc)
GROUP BY ALL
