-- The listings that have a class, with their key.
SELECT ndc, rxcui, dosage_form, dosage_route,
       coalesce(CAST(concept_bucket AS VARCHAR), substance, 'nan') || coalesce(dosage_route, 'nan')
       || before_form || if(dosage_form = 'Auto-Injector', dosage_form, '') || after_form
           AS equivalence_key
FROM conform_directory
JOIN resolve_concepts USING (ndc)
JOIN enrich_packages USING (ndc)
JOIN key_endings USING (ndc)
WHERE before_form IS NOT NULL
