-- Each release with its number and its neighbours.
SELECT release_date,
       row_number() OVER in_order AS release_no,
       lag(release_date) OVER in_order AS previous_release,
       lead(release_date) OVER in_order AS next_release
FROM (SELECT DISTINCT release_date FROM catalog_release)
WINDOW in_order AS (ORDER BY release_date)
