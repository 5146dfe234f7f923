WITH matched AS (
    SELECT package_row,
           regexp_extract(
               regexp_extract(packagedescription, '[^/*]*$'),
               '(\d*\.\d+|\d+)\s*([^\d()\s][^()]*?)\s*in\s*(\d+)\s*([^\d()\s][^()]*)',
               ['quantity', 'item', 'count', 'holder']
           ) AS part
    FROM drug_package
), items AS (
    SELECT *, regexp_replace(part.item, '\s+$', '') AS item, item IN ('g', 'h', 'L', 'mg', 'mL') AS filled
    FROM matched
)
SELECT package_row,
       CASE WHEN filled THEN regexp_replace(part.holder, '\s+$', '') ELSE nullif(item, '') END
           AS container,
       CASE WHEN filled THEN TRY_CAST(part.quantity AS DOUBLE) END AS fill_amount,
       CASE WHEN filled THEN item END AS fill_unit
FROM items
