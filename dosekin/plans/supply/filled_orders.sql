-- What fill_orders makes of a table named package_orders.
WITH spans AS (
    SELECT ndc, startmarketingdate AS first_day, coalesce(endmarketingdate, DATE 'infinity') AS last_day
    FROM drug_package JOIN conformed_codes ON raw = ndcpackagecode
    WHERE first_day <= last_day AND sample_package IS DISTINCT FROM 'Y'
), countable AS (
    SELECT ndc, equivalence_key, package_count
    FROM keyed_listings JOIN conform_directory USING (ndc) JOIN count_package_units USING (package_row)
    WHERE package_count > 0
), lines AS (
    SELECT *, EXISTS (FROM spans WHERE spans.ndc = line.ndc AND order_date BETWEEN first_day AND last_day) AS available
    FROM package_orders AS line
    WHERE ndc IS NOT NULL AND order_date IS NOT NULL AND isfinite(packages) AND packages > 0
), choices AS (
    SELECT own.ndc, order_date, own.package_count AS own_count,
           other.ndc AS other_ndc, other.package_count AS other_count
    FROM (SELECT DISTINCT ndc, order_date FROM lines WHERE NOT available) AS wanted
    JOIN countable AS own ON own.ndc = wanted.ndc
    JOIN countable AS other USING (equivalence_key)
    JOIN spans ON spans.ndc = other.ndc AND order_date BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY own.ndc, order_date ORDER BY abs(own_count - other_count), other_ndc) = 1
)
SELECT order_id, order_date, ndc, packages AS ordered_packages,
       CASE WHEN available THEN 'as_ordered' WHEN other_ndc IS NULL THEN 'unfilled' ELSE 'substituted' END AS outcome,
       if(available, ndc, other_ndc) AS supplied_ndc,
       if(available, packages, ceil(packages * own_count / other_count)) AS supplied_packages
FROM lines LEFT JOIN choices USING (ndc, order_date)
