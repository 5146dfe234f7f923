WITH simplified AS (
    SELECT ndc,
           string_split(container, ',')[1] AS container,
           CASE WHEN form LIKE '%INJECT%' THEN 'INJECTABLE' ELSE form END AS simple_form,
           CASE
               WHEN route LIKE '%INTRAMUSCULAR%' THEN 'INTRAMUSCULAR'
               WHEN route LIKE '%EPIDURAL%' THEN 'EPIDURAL'
               WHEN route LIKE '%INTRAVENOUS%' THEN 'INTRAVENOUS'
               WHEN route LIKE '%INFILTRATION%' THEN 'INFILTRATION'
               ELSE route
           END AS simple_route
    FROM conform_directory
    JOIN extract_fill USING (package_row)
)
SELECT *,
       CASE
           WHEN container = 'INJECTION' OR simple_route IN (
               'EPIDURAL', 'INFILTRATION', 'INTRACAVERNOUS', 'INTRADERMAL', 'INTRAMUSCULAR',
               'INTRATHECAL', 'INTRAVENOUS', 'INTRAVENTRICULAR', 'INTRAVESICAL', 'INTRAVITREAL',
               'PARENTERAL', 'PERINEURAL', 'SUBCUTANEOUS'
           ) THEN 'INJECTABLE'
           WHEN simple_route LIKE '%INHALATION%' THEN 'INHALANT'
           WHEN simple_route = 'AURICULAR (OTIC)' THEN 'OTIC'
           WHEN simple_route IN ('OPHTHALMIC', 'IRRIGATION') THEN simple_route
           ELSE simple_form
       END AS form_class
FROM simplified
