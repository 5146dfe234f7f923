WITH amounts AS (
    SELECT substance, form_class, unit_text, TRY_CAST(strength_key AS DOUBLE) AS amount, count(*) AS n
    FROM conform_directory
    JOIN classify_form USING (ndc)
    JOIN strength_signature USING (ndc)
    WHERE substance IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT substance, form_class, unit_text,
       amount AS lower_amount,
       lead(amount) OVER rising AS upper_amount,
       n AS lower_packages,
       lead(n) OVER rising AS upper_packages,
       if(upper_packages > lower_packages, upper_amount, lower_amount) AS suggested_amount
FROM amounts
WINDOW rising AS (PARTITION BY substance, form_class, unit_text ORDER BY amount)
QUALIFY upper_amount <= lower_amount * 1.05e0
