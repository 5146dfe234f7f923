WITH flows AS (
    SELECT release_date, earlier.code AS old_code, later.code AS new_code, count(*) AS n_packages
    FROM release_steps
    WHERE earlier.code IS NOT NULL AND later.code IS NOT NULL
    GROUP BY ALL
)
SELECT release_date, old_code, new_code,
       CASE
           WHEN count(*) OVER outgoing = 1 AND count(*) OVER incoming = 1 THEN 'renamed'
           WHEN count(*) OVER incoming = 1 THEN 'split'
           WHEN count(*) OVER outgoing = 1 THEN 'merged'
           ELSE 'moved'
       END AS kind,
       n_packages,
       n_packages / sum(n_packages) OVER outgoing AS old_share
FROM flows
WINDOW outgoing AS (PARTITION BY release_date, old_code),
       incoming AS (PARTITION BY release_date, new_code)
QUALIFY old_code <> new_code
