-- Each listing's concepts and class code.
SELECT ndc, equivalence_code AS code, coalesce(list(rxcui ORDER BY rxcui) FILTER (rxcui IS NOT NULL), []) AS rxcuis
FROM assign_codes
LEFT JOIN concept_candidates USING (ndc)
GROUP BY ALL
