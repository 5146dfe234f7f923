WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM billing_limit AS l
            WHERE l.effective_date = c.effective_date AND l.hcpcs_code = c.hcpcs_code) AS n_limits,
           (SELECT count(*) FROM billing_status AS s
            WHERE s.effective_date = c.effective_date AND s.hcpcs_code = c.hcpcs_code) AS n_statuses,
           (SELECT count(*) FROM billing_limit AS l
            WHERE l.effective_date = c.effective_date AND l.hcpcs_code <> c.hcpcs_code
              AND regexp_replace(l.hcpcs_code, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') = c.hcpcs_code
           ) AS n_padded_limits
    FROM (SELECT effective_date, hcpcs_code, count(*) AS n_crosswalk FROM stripped_crosswalk GROUP BY ALL) AS c
)
SELECT *,
       n_crosswalk * n_limits * greatest(n_statuses, 1) AS n_merged,
       CASE
           WHEN n_limits = 0 THEN if(n_padded_limits = 0, 'unpriced', 'padded_key')
           WHEN n_merged > n_crosswalk THEN 'multiplied'
           ELSE 'ok'
       END AS finding
FROM counted
