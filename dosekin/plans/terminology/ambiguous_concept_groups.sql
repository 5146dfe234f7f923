WITH RECURSIVE links AS (
    SELECT DISTINCT c.ndc, rxcui
    FROM ndc_map
    JOIN conformed_codes AS c ON raw = ndc_map.ndc
    WHERE is_valid AND rxcui IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.rxcui, b.rxcui AS neighbour FROM links AS a JOIN links AS b USING (ndc)
), labels (rxcui, group_rxcui) USING KEY (rxcui) AS (
    SELECT DISTINCT rxcui, rxcui FROM links
    UNION ALL
    SELECT neighbour, min(changed.group_rxcui)
    FROM labels AS changed
    JOIN neighbours USING (rxcui)
    JOIN recurring.labels AS known ON known.rxcui = neighbour AND changed.group_rxcui < known.group_rxcui
    GROUP BY neighbour
), sizes AS (
    SELECT group_rxcui, count(DISTINCT rxcui) AS n_concepts, count(DISTINCT ndc) AS n_ndcs
    FROM labels
    JOIN links USING (rxcui)
    GROUP BY group_rxcui
)
SELECT rxcui, group_rxcui, n_concepts, n_ndcs FROM labels JOIN sizes USING (group_rxcui)
