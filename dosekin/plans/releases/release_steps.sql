-- Each package's row in a release (later) beside its row in the release before (earlier).
WITH dated AS (
    SELECT DISTINCT * FROM catalog_release JOIN release_dates USING (release_date)
)
SELECT coalesce(b.release_date, a.next_release) AS release_date,
       coalesce(b.ndc, a.ndc) AS ndc,
       {code: a.equivalence_code, description: a.description, strength: a.strength, measure: a.measure}
           AS earlier,
       {code: b.equivalence_code, description: b.description, strength: b.strength, measure: b.measure}
           AS later
FROM (FROM dated WHERE next_release IS NOT NULL) AS a
FULL JOIN dated AS b ON b.ndc = a.ndc AND b.release_date = a.next_release
