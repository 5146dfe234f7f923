WITH lengths AS (
    SELECT CAST(range AS INTEGER) AS code_length FROM range(3, 8)
), short_codes AS (
    SELECT code_length, count(DISTINCT equivalence_key) AS keys, count(*) AS listings
    FROM (SELECT *, unnest(range(3, 8)) AS code_length FROM assign_codes)
    WHERE equivalence_key IS NOT NULL
    GROUP BY code_length, left(equivalence_code, code_length)
)
SELECT lengths.code_length,
       CAST(coalesce(sum(keys), 0) AS BIGINT) AS n_keys,
       count(keys) AS n_codes,
       count(*) FILTER (keys > 1) AS n_colliding_codes,
       CAST(coalesce(sum(listings) FILTER (keys > 1), 0) AS BIGINT) AS n_packages_affected
FROM lengths
LEFT JOIN short_codes USING (code_length)
GROUP BY ALL
