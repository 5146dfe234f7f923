SELECT package_row, ndc, reason, CASE WHEN reason = 'duplicate' THEN kept_row END AS kept_row
FROM (
    SELECT p.package_row, c.ndc, kept.package_row AS kept_row,
           CASE
               WHEN c.ndc IS NULL THEN 'bad_ndc'
               WHEN NOT EXISTS (FROM drug_product AS d WHERE d.productndc = p.productndc)
                   THEN 'no_product'
               WHEN kept.package_row <> p.package_row THEN 'duplicate'
               WHEN packagedescription IS NULL THEN 'no_packaging'
               WHEN strength_key IS NULL THEN 'bad_strength'
           END AS reason
    FROM drug_package AS p
    LEFT JOIN conformed_codes AS c ON raw = ndcpackagecode
    LEFT JOIN conform_directory AS kept ON kept.ndc = c.ndc
    LEFT JOIN strength_signature AS s ON s.ndc = c.ndc
)
WHERE reason IS NOT NULL
