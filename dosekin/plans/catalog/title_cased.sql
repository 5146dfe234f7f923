-- Every container and brand beside its title-cased form.
SELECT raw,
       array_to_string(list_transform(
           regexp_extract_all(raw, '\pL+|\PL+'), lambda run: upper(run[:1]) || lower(run[2:])
       ), '') AS title
FROM (SELECT container AS raw FROM classify_form UNION SELECT brand FROM conform_directory)
