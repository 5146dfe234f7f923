-- The latest release, without repeats.
SELECT DISTINCT * FROM catalog_release
WHERE release_date = (SELECT max(release_date) FROM catalog_release)
