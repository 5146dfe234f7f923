SELECT release_date, previous_release,
       count(*) FILTER (earlier.code IS NULL AND later.code IS NOT NULL) AS n_added,
       count(*) FILTER (earlier.code IS NOT NULL AND later.code IS NULL) AS n_deprecated,
       count(*) FILTER (earlier.code <> later.code) AS n_recoded,
       count(*) FILTER (earlier.code = later.code) AS n_kept,
       count(*) FILTER (
           earlier.code IS NOT NULL AND later.code IS NOT NULL
           AND earlier.description IS DISTINCT FROM later.description
       ) AS n_redescribed,
       n_kept / nullif(n_kept + n_recoded, 0) AS stability
FROM release_steps
JOIN release_dates USING (release_date)
WHERE previous_release IS NOT NULL
GROUP BY release_date, previous_release
