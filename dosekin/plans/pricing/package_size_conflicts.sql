WITH judged AS (
    SELECT *,
           container = lag(item, 1, container) OVER (PARTITION BY package_row ORDER BY level_no)
           AND item NOT IN ('g', 'h', 'L', 'mg', 'mL')
           AND quantity_text NOT LIKE '%.%' AS counts
    FROM package_levels
), containers AS (
    SELECT package_row, product(quantity) AS n_containers
    FROM (FROM judged QUALIFY bool_and(counts) OVER (PARTITION BY package_row ORDER BY level_no))
    GROUP BY package_row
), readings AS (
    SELECT ndc, hcpcs_code, pkg_size * pkg_qty AS crosswalk_content,
           coalesce(n_containers, 1) * unnest(CASE
               WHEN fill_unit IN ('mL', 'g') THEN [fill_amount]
               WHEN fill_unit = 'L' THEN [fill_amount * 1000]
               WHEN fill_unit = 'h' THEN [fill_amount, 1]
               WHEN fill_unit = 'mg' THEN [fill_amount, fill_amount / 1000, 1]
               ELSE [1]
           END) AS directory_content,
           packaging
    FROM (SELECT ndc AS raw, * EXCLUDE (ndc) FROM stripped_crosswalk)
    JOIN conformed_codes USING (raw)
    JOIN conform_directory USING (ndc)
    JOIN extract_fill USING (package_row)
    LEFT JOIN containers USING (package_row)
    WHERE effective_date = (SELECT max(effective_date) FROM billing_crosswalk)
      AND container IS NOT NULL AND isfinite(crosswalk_content) AND crosswalk_content > 0
), closest AS (
    SELECT DISTINCT ON (ndc, hcpcs_code, crosswalk_content) * FROM readings
    ORDER BY abs(directory_content - crosswalk_content), directory_content
)
SELECT * FROM closest WHERE abs(directory_content / crosswalk_content - 1) > 0.01e0
