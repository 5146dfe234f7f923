WITH described AS (
    SELECT DISTINCT equivalence_code AS code, lower(description) AS text,
           dense_rank() OVER (ORDER BY lower(description)) AS id
    FROM current_packages
), grams AS (
    SELECT DISTINCT id, text[place:place + 2] AS gram
    FROM (SELECT id, text, unnest(range(1, length(text) - 1)) AS place FROM described)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM grams
), alike AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS score
    FROM sized AS a
    JOIN sized AS b ON a.gram = b.gram AND 10 * least(a.size, b.size) >= 9 * greatest(a.size, b.size)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING score >= 0.9e0
)
SELECT a.code AS code_a, b.code AS code_b, max(score) AS similarity
FROM alike
JOIN described AS a ON a.id = id_a
JOIN described AS b ON b.id = id_b
WHERE a.code < b.code
GROUP BY ALL
