-- Every raw package code of any source beside its 5-4-2 form.
SELECT raw, ndc, coalesce(regexp_full_match(ndc, '[0-9]{5}-[0-9]{4}-[0-9]{2}'), false) AS is_valid
FROM (
    SELECT raw,
           CASE
               WHEN length(raw) < 10 THEN NULL
               WHEN raw NOT LIKE '%-%' AND length(raw) = 12
                   THEN raw[2:6] || '-' || raw[7:10] || '-' || raw[11:]
               WHEN raw NOT LIKE '%-%' THEN raw[:5] || '-' || raw[6:9] || '-' || raw[10:]
               WHEN length(raw) = 13 THEN raw
               WHEN raw[6] <> '-' THEN '0' || raw
               WHEN raw[10] = '-' THEN raw[:6] || '0' || raw[7:]
               ELSE raw[:11] || '0' || raw[12:]
           END AS ndc
    FROM (
        SELECT ndcpackagecode AS raw FROM drug_package
        UNION SELECT ndc FROM ndc_map
        UNION SELECT ndc FROM catalog_release
        UNION SELECT ndc FROM stripped_crosswalk
    )
)
