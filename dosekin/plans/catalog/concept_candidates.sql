WITH supported AS (
    SELECT ndc, rxcui,
           if(strength_key IS NULL, 0, count(*) OVER (PARTITION BY rxcui, form_class, strength_key))
               AS support
    FROM (
        SELECT DISTINCT c.ndc, rxcui
        FROM ndc_map
        JOIN conformed_codes AS c ON raw = ndc_map.ndc
        WHERE rxcui IS NOT NULL
    )
    JOIN classify_form USING (ndc)
    JOIN strength_signature USING (ndc)
)
SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY support DESC, rxcui) = 1 AS chosen
FROM supported
