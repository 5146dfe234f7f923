SELECT equivalence_key,
       count(*) AS n_packages,
       count(DISTINCT substance) AS n_substances,
       count(DISTINCT unit_text) AS n_units,
       count(DISTINCT dea_schedule) AS n_schedules,
       bool_or(regexp_matches(strength_key, '(^|; )0(\.0)?(; |$)')) AS has_zero_amount
FROM keyed_listings
JOIN conform_directory USING (ndc)
JOIN strength_signature USING (ndc)
GROUP BY equivalence_key
HAVING n_substances > 1 OR n_units > 1 OR n_schedules > 1 OR has_zero_amount
