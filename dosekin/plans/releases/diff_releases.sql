SELECT * EXCLUDE (release_date) FROM release_changes
WHERE release_date = (SELECT max(release_date) FROM catalog_release)
