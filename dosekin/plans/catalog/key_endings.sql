-- What follows the route in a listing's key, apart from its dosage form.
SELECT ndc,
       strength_key || if(container IN ('AMPULE', 'SYRINGE'), container, '') AS before_form,
       if(lower(brand) IN (SELECT applies_to FROM substance_rule WHERE rule_kind = 'brand'),
          lower(brand), '') AS after_form
FROM conform_directory
JOIN classify_form USING (ndc)
JOIN strength_signature USING (ndc)
