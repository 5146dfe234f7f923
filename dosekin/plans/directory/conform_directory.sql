SELECT ndc, package_row, product_row,
       replace(packagedescription, '*', '/') AS packaging,
       proprietaryname AS brand,
       nonproprietaryname AS generic_name,
       dosageformname AS form,
       routename AS route,
       substancename AS substance,
       coalesce(active_numerator_strength, '1') AS strength,
       coalesce(active_ingred_unit, 'mL/mL') AS unit,
       labelername AS supplier,
       applicationnumber AS application_number,
       deaschedule AS dea_schedule
FROM drug_package
JOIN drug_product USING (productndc)
JOIN conformed_codes ON raw = ndcpackagecode
WHERE ndc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY package_row, product_row) = 1
