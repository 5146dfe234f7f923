SELECT ndc, min(release_date) AS valid_from, last(next_release ORDER BY release_no) AS valid_to,
       equivalence_code, count(*) AS n_releases
FROM (
    SELECT *, release_no - row_number() OVER (PARTITION BY ndc, equivalence_code ORDER BY release_no) AS run
    FROM (SELECT DISTINCT ndc, release_date, equivalence_code FROM catalog_release)
    JOIN release_dates USING (release_date)
    WHERE equivalence_code IS NOT NULL
)
GROUP BY ndc, equivalence_code, run
