WITH grams AS (
    SELECT DISTINCT name, text[place:place + 2] AS gram
    FROM (
        SELECT name, text, unnest(range(1, length(text) - 1)) AS place
        FROM (
            SELECT DISTINCT labelername AS name, regexp_replace(lower(name), '[^\pL\pN]', '', 'g') AS text
            FROM drug_product
        )
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size FROM grams
)
SELECT a.name AS supplier_a, b.name AS supplier_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.7e0
