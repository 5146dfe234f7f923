WITH malformed AS (
    SELECT effective_start_date, sum(n_rows) AS n, list_sort(list_distinct(list(ndc)))[:10] AS examples
    FROM find_malformed_ndcs
    GROUP BY ALL
)
SELECT effective_start_date, n_rows, CAST(coalesce(n, 0) AS BIGINT) AS n_malformed,
       coalesce(examples, []) AS examples
FROM (SELECT effective_start_date, count(*) AS n_rows FROM merge_pricing GROUP BY ALL)
LEFT JOIN malformed USING (effective_start_date)
