WITH RECURSIVE carried AS (
    SELECT DISTINCT ndc, equivalence_code AS code FROM catalog_release WHERE equivalence_code IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.code, b.code AS neighbour FROM carried AS a JOIN carried AS b USING (ndc)
), labels (code, lineage_code) USING KEY (code) AS (
    SELECT DISTINCT code, code FROM carried
    UNION ALL
    SELECT neighbour, min(changed.lineage_code)
    FROM labels AS changed
    JOIN neighbours USING (code)
    JOIN recurring.labels AS known ON known.code = neighbour AND changed.lineage_code < known.lineage_code
    GROUP BY neighbour
), sizes AS (
    SELECT lineage_code, count(DISTINCT code) AS n_codes, count(DISTINCT ndc) AS n_packages
    FROM labels
    JOIN carried USING (code)
    GROUP BY lineage_code
)
SELECT code AS equivalence_code, lineage_code, n_codes, n_packages
FROM labels
JOIN sizes USING (lineage_code)
