WITH quarters AS (
    SELECT effective_date, lead(effective_date) OVER (ORDER BY effective_date) AS next_date
    FROM (SELECT DISTINCT effective_date FROM billing_crosswalk)
), listed AS (
    SELECT effective_date, next_date, ndc, list_sort(list(DISTINCT hcpcs_code)) AS codes
    FROM stripped_crosswalk
    JOIN quarters USING (effective_date)
    WHERE hcpcs_code <> '' AND ndc <> ''
    GROUP BY ALL
)
SELECT coalesce(b.effective_date, a.next_date) AS effective_date,
       coalesce(b.ndc, a.ndc) AS ndc,
       CASE WHEN a.ndc IS NULL THEN 'added' WHEN b.ndc IS NULL THEN 'removed' ELSE 'reassigned' END
           AS change_type,
       coalesce(a.codes, []) AS old_codes,
       coalesce(b.codes, []) AS new_codes
FROM listed AS a
FULL JOIN listed AS b ON b.ndc = a.ndc AND b.effective_date = a.next_date
WHERE a.codes IS DISTINCT FROM b.codes
  AND coalesce(b.effective_date, a.next_date) > (SELECT min(effective_date) FROM quarters)
