-- What check_deliveries makes of a table named substitutions.
WITH parted AS (
    SELECT ndc, equivalence_key AS key,
           [coalesce(CAST(concept_bucket AS VARCHAR), substance, 'nan'), coalesce(dosage_route, 'nan'), strength_key,
            before_form[length(strength_key) + 1:], if(dosage_form = 'Auto-Injector', dosage_form, ''), after_form]
               AS parts
    FROM keyed_listings
    JOIN conform_directory USING (ndc)
    JOIN resolve_concepts USING (ndc)
    JOIN strength_signature USING (ndc)
    JOIN key_endings USING (ndc)
), judged AS (
    SELECT pair.*, a.parts AS ordered_parts, b.parts AS received_parts,
           CASE
               WHEN ordered_ndc = received_ndc THEN 'same'
               WHEN a.key IS NULL OR b.key IS NULL THEN 'unknown'
               WHEN a.key = b.key THEN 'interchangeable'
               ELSE 'different'
           END AS verdict
    FROM (SELECT ordered_ndc, received_ndc, count(*) AS n_lines FROM substitutions GROUP BY ALL) AS pair
    LEFT JOIN parted AS a ON a.ndc = ordered_ndc
    LEFT JOIN parted AS b ON b.ndc = received_ndc
)
SELECT ordered_ndc, received_ndc, n_lines, verdict,
       list_filter(['drug', 'route', 'strength', 'container', 'injector', 'brand'],
                   lambda part, n: verdict = 'different' AND ordered_parts[n] <> received_parts[n]) AS differences
FROM judged
