-- Rewrites the rows (id, raw) of a relation named texts, which the including query defines.
WITH steps AS (
    SELECT id,
           regexp_replace(raw, 'HYDROCHLORIDE|[Hh]ydrochloride|Hcl', 'HCl', 'g') AS salted,
           replace(upper(salted[:1]) || salted[2:], '.0 ', ' ') AS whole,
           regexp_extract_all(whole, '[ /;]|[^ /;]+') AS tokens
    FROM texts
), recased AS (
    SELECT id,
           array_to_string(list_transform(tokens, lambda token, place: CASE
               WHEN tokens[place - 1] IN (' ', '/') AND place < len(tokens)
                   THEN coalesce(MAP {'ML': 'mL', 'MG': 'mg', 'MCG': 'mcg', 'MEQ': 'mEq'}[token], token)
               ELSE token
           END), '') AS text
    FROM steps
), moved AS (
    SELECT id,
           regexp_replace(
               regexp_replace(
                   text,
                   '(?s)^(\d+(?:\.\d+)?\s+[\pL\pN_]+)\s+(.*\d+\s+[\pL\pN_]+/[\pL\pN_]+)(.*)',
                   '\2 \1\3'
               ),
               '(?s)^((?:3-Bead\s)?\d+\s+HR)\s+(.*mg)(.*)',
               '\2 \1\3'
           ) AS text
    FROM recased
)
SELECT id,
       array_to_string(list_transform(
           string_split(replace(text, ' / ', '; '), '; '), lambda part: upper(part[:1]) || part[2:]
       ), '; ') AS description
FROM moved
