WITH matched AS (
    SELECT ndc, coalesce(lead(ndc) OVER ring, min(ndc) OVER ring) AS partner_ndc,
           equivalence_key, dosage_route
    FROM keyed_listings
    WINDOW ring AS (PARTITION BY equivalence_key ORDER BY ndc)
    QUALIFY partner_ndc <> ndc
)
SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM matched
WINDOW stratum AS (PARTITION BY dosage_route)
QUALIFY row_number() OVER (PARTITION BY dosage_route ORDER BY sha256(ndc)) <= 50
