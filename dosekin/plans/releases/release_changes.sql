-- What each release changed. The first one added all that it has.
WITH changes AS (
    SELECT release_date, ndc,
           CASE
               WHEN earlier.code IS NULL THEN 'added'
               WHEN later.code IS NULL THEN 'deprecated'
               ELSE 'recoded'
           END AS change_type,
           earlier.code AS old_value, later.code AS new_value,
           if(later.code IS NULL, earlier, later) AS shown
    FROM release_steps
    WHERE earlier.code IS DISTINCT FROM later.code
    UNION ALL
    SELECT release_date, ndc, 'redescribed', earlier.description, later.description, later
    FROM release_steps
    WHERE (earlier.code IS NOT NULL OR later.code IS NOT NULL)
      AND earlier.description IS DISTINCT FROM later.description
)
SELECT release_date, ndc, change_type, old_value, new_value, shown.description, shown.strength, shown.measure
FROM changes
