SELECT form.rxcui1 AS rxcui, form.rxcui2 AS dose_form_rxcui, form_name.str AS dose_form,
       parent.rxcui2 AS group_rxcui, parent_name.str AS dose_form_group
FROM first_edges AS form
LEFT JOIN first_names AS form_name ON form_name.rxcui = form.rxcui2 AND form_name.tty = 'DF'
LEFT JOIN first_edges AS parent ON parent.rxcui1 = form.rxcui2 AND parent.rela = 'inverse_isa'
LEFT JOIN first_names AS parent_name ON parent_name.rxcui = parent.rxcui2 AND parent_name.tty = 'DFG'
WHERE form.rela = 'dose_form_of'
