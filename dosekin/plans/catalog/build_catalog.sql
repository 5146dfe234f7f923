WITH texts AS (
    SELECT ndc AS id, coalesce(terminology_description, description) AS raw
    FROM enrich_packages
    LEFT JOIN synthesize_descriptions USING (ndc)
)
SELECT ndc, rxcui, equivalence_code, package_count, supplier, description, dosage_form, dosage_route,
       shown.strength, measure, application_number, generic_description, shown.dea_schedule
FROM conform_directory
JOIN resolve_concepts USING (ndc)
JOIN assign_codes USING (ndc)
JOIN count_package_units USING (package_row)
JOIN enrich_packages USING (ndc)
JOIN standardize_attributes AS shown USING (ndc)
JOIN ({house_style}) ON id = ndc
