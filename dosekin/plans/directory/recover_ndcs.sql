WITH malformed AS (
    SELECT 'terminology' AS origin, raw AS raw_ndc
    FROM ndc_map JOIN conformed_codes ON raw = ndc_map.ndc WHERE NOT is_valid
    UNION ALL
    SELECT 'crosswalk', ndc FROM stripped_crosswalk
    WHERE NOT regexp_full_match(ndc, '[0-9]{5}-[0-9]{4}-[0-9]{2}') AND coalesce(hcpcs_code, '') NOT LIKE 'Q%'
), counted AS (
    SELECT origin, raw_ndc, count(*) AS n_rows,
           regexp_replace(raw_ndc, '[^0-9]', '', 'g') AS digits,
           [length(run) FOR run IN regexp_extract_all(raw_ndc, '[0-9]+')] AS runs
    FROM malformed WHERE raw_ndc <> '' GROUP BY origin, raw_ndc
), listed AS (
    SELECT DISTINCT ndc, replace(ndc, '-', '') AS bare
    FROM drug_package JOIN conformed_codes ON raw = ndcpackagecode WHERE is_valid
), spellings AS (
    -- The other way round from the job: every run of digits that could stand for a listed code.
    SELECT ndc, bare AS spelling, NULL::BIGINT[] AS layout FROM listed
    UNION ALL SELECT ndc, pad || bare, NULL FROM listed, range(10) AS pads(pad)
    UNION ALL SELECT ndc, bare[2:], [4, 4, 2] FROM listed WHERE bare[1] = '0'
    UNION ALL SELECT ndc, bare[:5] || bare[7:], [5, 3, 2] FROM listed WHERE bare[6] = '0'
    UNION ALL SELECT ndc, bare[:9] || bare[11:], [5, 4, 1] FROM listed WHERE bare[10] = '0'
)
SELECT origin, raw_ndc, n_rows,
       coalesce(list(DISTINCT meant ORDER BY meant) FILTER (meant IS NOT NULL), []) AS candidates,
       CASE WHEN count(DISTINCT meant) = 1 THEN min(meant) END AS ndc
FROM (
    SELECT *, CASE WHEN runs = layout OR runs NOT IN ([4, 4, 2], [5, 3, 2], [5, 4, 1]) THEN ndc END AS meant
    FROM counted LEFT JOIN spellings ON spelling = digits
)
GROUP BY origin, raw_ndc, n_rows
