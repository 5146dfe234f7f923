SELECT ndc,
       CASE
           WHEN dose_form IS NULL
               OR dose_form IN ('Injection', 'Injectable Solution', 'Injectable Suspension')
               THEN title
           ELSE dose_form
       END AS dosage_form,
       CASE
           WHEN dose_form_group IS NULL OR form_class IN (
               'BUCCAL', 'CHEWABLE', 'DENTAL', 'DISINTEGRATING ORAL', 'DRUG IMPLANT', 'GRANULE',
               'INHALANT', 'INJECTABLE', 'INTRAPERITONEAL', 'INTRATRACHEAL', 'IRRIGATION', 'LOZENGE',
               'MEDICATED PAD OR TAPE', 'MOUTHWASH', 'MUCOSAL', 'NASAL', 'OPHTHALMIC', 'ORAL',
               'ORAL CREAM', 'ORAL FILM', 'ORAL FOAM', 'ORAL GEL', 'ORAL LIQUID', 'ORAL OINTMENT',
               'ORAL PASTE', 'ORAL POWDER', 'ORAL SPRAY', 'OTIC', 'PASTE', 'PELLET', 'PILL',
               'PYELOCALYCEAL', 'RECTAL', 'SHAMPOO', 'SOAP', 'SUBLINGUAL', 'TOOTHPASTE', 'TOPICAL',
               'TRANSDERMAL', 'URETHRAL', 'VAGINAL'
           ) THEN form_class
           WHEN dose_form_group LIKE '% Product%' THEN upper(left(dose_form_group, -8))
           ELSE upper(dose_form_group)
       END AS dosage_route,
       CASE
           WHEN dose_form <> dosage_form THEN replace(description, dose_form, dosage_form)
           ELSE description
       END AS terminology_description
FROM resolve_concepts
JOIN classify_form USING (ndc)
LEFT JOIN title_cased ON raw = container
LEFT JOIN concept_dose_forms USING (rxcui)
LEFT JOIN concept_descriptions USING (rxcui)
