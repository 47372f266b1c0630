WITH headers AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || header_line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS names,
        ['branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id', 'sale_day',
            'sale_month', 'sale_year', 'branch_name', 'dealer_name', 'product_name'] AS wanted
    FROM landing_files
), listed AS (
    SELECT file_id, coalesce(names, []) AS names, list_sort(wanted) AS wanted FROM headers
)
SELECT file_id,
    coalesce(array_to_string([w FOR w IN wanted IF NOT list_contains(names, w)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([w FOR w IN wanted IF len([n FOR n IN names IF n = w]) > 1], ','), '')
        AS repeated_columns,
    len([n FOR n IN names IF NOT list_contains(wanted, n)])::INTEGER AS extra_fields,
    missing_columns = '' AND repeated_columns = '' AS loadable,
    (SELECT count(*) FROM landing_lines l WHERE l.file_id = listed.file_id) AS line_count
FROM listed
