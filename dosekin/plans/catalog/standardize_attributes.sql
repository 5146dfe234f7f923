SELECT ndc,
       regexp_replace(strength_key, '\.0(; |$)', '\1', 'g') AS strength,
       upper(unit_text).replace('/;', ';').regexp_replace('/$', '')
           .replace('ML', 'mL').replace('MG', 'mg').replace('MCG', 'mcg').replace('MEQ', 'mEq')
           AS measure,
       regexp_replace(substance, 'HYDROCHLORIDE|[Hh]ydrochloride|Hcl', 'HCl', 'g')
           AS generic_description,
       coalesce(
           CAST(list_position(['CII', 'CIII', 'CIV', 'CV', 'CVI'], d.dea_schedule) + 1 AS VARCHAR),
           d.dea_schedule
       ) AS dea_schedule
FROM conform_directory AS d
JOIN strength_signature USING (ndc)
