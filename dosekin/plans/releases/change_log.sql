-- What diff_archive makes of the releases, each in a file of its own.
FROM release_changes WHERE release_date > (SELECT min(release_date) FROM catalog_release)
