WITH dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1900 AND 2100
            THEN try(make_date(sale_year, sale_month, sale_day)) END AS real_date
    FROM source_cars
), counted AS (
    SELECT source_system, count(*) AS row_count,
        count(*) FILTER (regexp_full_match(date_id, 'DT[0-9]{5}') IS NOT TRUE) AS date_id_format,
        count(*) FILTER (real_date IS NULL) AS calendar,
        count(*) FILTER (model_id NOT LIKE '%-%') AS model_separator,
        count(*) FILTER (revenue IS NULL OR units_sold IS NULL OR units_sold = 0) AS unit_price,
        count(*) FILTER (branch_id <> trim(branch_id, ' ') OR dealer_id <> trim(dealer_id, ' ')
            OR model_id <> trim(model_id, ' ')) AS padded_id
    FROM dated
    GROUP BY source_system
)
SELECT source_system, rule_name, violations, row_count
FROM counted UNPIVOT (
    violations FOR rule_name IN (date_id_format, calendar, model_separator, unit_price, padded_id)
)
