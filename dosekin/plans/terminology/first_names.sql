-- Each concept's first name of every term type.
SELECT tty, rxcui, str
FROM concept_name
WHERE sab = 'RXNORM'
QUALIFY row_number() OVER (PARTITION BY tty, rxcui ORDER BY rxaui) = 1
