SELECT ndc, package_row, product_row, packaging, supplier, n_listings
FROM conform_directory
JOIN (
    SELECT ndc, count(*) AS n_listings
    FROM drug_package
    JOIN conformed_codes ON raw = ndcpackagecode
    WHERE productndc IN (SELECT productndc FROM drug_product)
    GROUP BY ndc
) USING (ndc)
