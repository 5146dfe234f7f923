WITH texts AS (
    SELECT rxaui AS id, rxcui, str AS raw
    FROM concept_name
    WHERE sab = 'RXNORM' AND tty IN ('SBD', 'SCD')
)
SELECT id AS rxaui, rxcui, description
FROM texts
JOIN ({house_style}) USING (id)
