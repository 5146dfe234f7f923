-- The map with its codes recovered, its concepts brought up to date and its wrong links removed.
WITH updated AS MATERIALIZED (
    SELECT coalesce(recovered.ndc, link.ndc) AS ndc, coalesce(current_rxcui, rxcui) AS rxcui
    FROM ndc_map AS link
    LEFT JOIN recover_ndcs AS recovered ON origin = 'terminology' AND raw_ndc = link.ndc
    LEFT JOIN current_concepts USING (rxcui)
), wrong AS (
    WITH ndc_map AS (FROM updated)
    SELECT raw AS ndc, rxcui FROM ({wrong_ingredient_links...}) JOIN ({conformed_codes...}) USING (ndc)
)
FROM updated ANTI JOIN wrong USING (ndc, rxcui)
