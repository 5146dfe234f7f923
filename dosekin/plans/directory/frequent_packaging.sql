SELECT regexp_replace(regexp_replace(packagedescription, ' *\([^)]*\)', '', 'g'), '[\d.]+', '#', 'g')
           AS shape,
       count(*) AS est_rows
FROM drug_package
WHERE packagedescription IS NOT NULL
GROUP BY shape
HAVING 200 * count(*) >= (SELECT count(packagedescription) FROM drug_package)
