-- DuckDB has no SHAKE-256: the caller supplies short_code(key).
SELECT ndc, equivalence_key, short_code(equivalence_key) AS equivalence_code
FROM conform_directory
LEFT JOIN keyed_listings USING (ndc)
