-- The coded packages of the latest release.
SELECT * FROM latest_catalog WHERE equivalence_code IS NOT NULL
