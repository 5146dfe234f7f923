WITH lists AS (
    SELECT ndc, dosage_form,
           CASE WHEN lower(brand) IS DISTINCT FROM lower(generic_name)
               THEN '[' || nullif(title, '') || ']' END AS bracket,
           string_split(strength_key, '; ') AS amounts,
           string_split(upper(unit_text), '; ') AS units,
           string_split(
               replace(replace(replace(lower(generic_name), ', and', ','), ' and', ','), ', ', ','), ','
           ) AS generics,
           string_split(lower(substance), '; ') AS substances,
           CASE
               WHEN len(generics) = len(amounts)
                   AND (len(amounts) = 1 OR starts_with(list_sort(generics)[1], lower(substance)[:2]))
                   THEN list_sort(generics)
               WHEN len(substances) = len(amounts) THEN substances
           END AS labels
    FROM conform_directory
    JOIN strength_signature USING (ndc)
    JOIN enrich_packages USING (ndc)
    LEFT JOIN title_cased ON raw = brand
    WHERE strength_key IS NOT NULL AND terminology_description IS NULL
)
SELECT ndc,
       concat_ws(
           ' ',
           CASE WHEN labels IS NULL THEN nullif(array_to_string(generics, ', '), '') END,
           array_to_string(list_transform(amounts, lambda amount, place: concat_ws(
               ' ',
               nullif(upper(labels[place][:1]) || labels[place][2:], ''),
               amount,
               nullif(regexp_replace(units[place], '/$', ''), '')
           )), '; '),
           nullif(dosage_form, ''),
           bracket
       ) AS description
FROM lists
