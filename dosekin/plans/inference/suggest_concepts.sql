WITH mapped AS (
    SELECT c.ndc FROM ndc_map JOIN conformed_codes AS c ON raw = ndc_map.ndc WHERE rxcui IS NOT NULL
), targets AS (
    SELECT DISTINCT product_row,
           list_distinct(regexp_extract_all(lower(substance), '[a-z0-9]+')) AS required,
           list_distinct(regexp_extract_all(
               lower(concat_ws(' ', substance, strength, route, form)), '[a-z0-9]+'
           )) AS words
    FROM conform_directory
    WHERE product_row NOT IN (SELECT product_row FROM conform_directory JOIN mapped USING (ndc))
), generics AS (
    SELECT *, unnest(words) AS word
    FROM (
        SELECT rxaui, rxcui, str, list_distinct(regexp_extract_all(lower(str), '[a-z0-9]+')) AS words
        FROM concept_name
        WHERE sab = 'RXNORM' AND tty = 'SCD'
    )
)
SELECT product_row, rxcui, str AS concept_text,
       len(list_intersect(t.words, g.words)) / len(list_distinct(t.words || g.words)) AS score,
       count(*) OVER (PARTITION BY product_row) AS n_candidates
FROM targets AS t
JOIN generics AS g ON word = required[1] AND list_has_all(g.words, required)
QUALIFY row_number() OVER (PARTITION BY product_row ORDER BY score DESC, rxaui) = 1
