WITH sections AS (
    SELECT package_row, unnest(texts) AS section, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT package_row, string_split(replace(packagedescription, '*', '/'), ' / ') AS texts
        FROM drug_package
    )
), matched AS (
    SELECT package_row, place,
           regexp_extract(
               regexp_replace(section, '\([^)]*\)', '', 'g'),
               '^(\d+(?:\.\d+)?)\s*([^\d()]*)\s*in\s*(\d+)\s*([^\d()]*)',
               ['quantity', 'item', 'count', 'holder']
           ) AS part
    FROM sections
)
SELECT package_row,
       CAST(row_number() OVER (PARTITION BY package_row ORDER BY place) AS INTEGER) AS level_no,
       part.quantity AS quantity_text,
       CAST(part.quantity AS DOUBLE) AS quantity,
       regexp_replace(part.item, '^\s+|\s+$', '', 'g') AS item,
       CAST(part.count AS DOUBLE) AS per_count,
       regexp_replace(part.holder, '^\s+|\s+$', '', 'g') AS container
FROM matched
WHERE part.quantity <> ''
