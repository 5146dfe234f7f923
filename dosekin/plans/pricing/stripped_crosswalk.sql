-- The crosswalk without Unicode white space around its texts.
SELECT regexp_replace(
           COLUMNS('^(hcpcs_code|description|ndc|drug_name)$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
       ),
       pkg_size, pkg_qty, billunitspkg AS billing_units_per_package, effective_date
FROM (SELECT hcpcs_code, short_description AS description, ndc2 AS ndc, * EXCLUDE (hcpcs_code)
      FROM billing_crosswalk)
