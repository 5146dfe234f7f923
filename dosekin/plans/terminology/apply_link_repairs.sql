SELECT ndc, earlier.rxcuis AS old_rxcuis, later.rxcuis AS new_rxcuis, earlier.code AS old_code, later.code AS new_code,
       old_code IS DISTINCT FROM new_code AS recoded
FROM linked_codes AS earlier
JOIN (WITH ndc_map AS (FROM repaired_links) FROM ({linked_codes...})) AS later USING (ndc)
WHERE recoded OR old_rxcuis <> new_rxcuis
