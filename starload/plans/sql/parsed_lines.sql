-- Defines parsed: each delivered line with its typed sale, or the reason to reject it.
WITH headers AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || header_line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS names,
        ['branch_id', 'dealer_id', 'model_id', 'revenue', 'units_sold', 'date_id', 'sale_day',
            'sale_month', 'sale_year', 'branch_name', 'dealer_name', 'product_name'] AS wanted
    FROM landing_files
), lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM landing_lines LEFT JOIN headers USING (file_id)
), picked AS (
    SELECT *,
        nullif(fields[list_position(names, 'branch_id')], '') AS raw_branch_id,
        nullif(fields[list_position(names, 'dealer_id')], '') AS raw_dealer_id,
        nullif(fields[list_position(names, 'model_id')], '') AS raw_model_id,
        nullif(fields[list_position(names, 'revenue')], '') AS raw_revenue,
        nullif(fields[list_position(names, 'units_sold')], '') AS raw_units_sold,
        nullif(fields[list_position(names, 'date_id')], '') AS raw_date_id,
        nullif(fields[list_position(names, 'sale_day')], '') AS raw_sale_day,
        nullif(fields[list_position(names, 'sale_month')], '') AS raw_sale_month,
        nullif(fields[list_position(names, 'sale_year')], '') AS raw_sale_year,
        nullif(fields[list_position(names, 'branch_name')], '') AS raw_branch_name,
        nullif(fields[list_position(names, 'dealer_name')], '') AS raw_dealer_name,
        nullif(fields[list_position(names, 'product_name')], '') AS raw_product_name,
        '^ *([+-]?[0-9]+)([.][0-9]+)? *$' AS number
    FROM lines
), typed AS (
    SELECT *,
        left(raw_branch_id, 200) AS branch_id,
        left(raw_dealer_id, 200) AS dealer_id,
        left(raw_model_id, 200) AS model_id,
        try_cast(regexp_extract(raw_revenue, number, 1) AS BIGINT) AS revenue,
        try_cast(regexp_extract(raw_units_sold, number, 1) AS BIGINT) AS units_sold,
        left(raw_date_id, 200) AS date_id,
        try_cast(regexp_extract(raw_sale_day, number, 1) AS INTEGER) AS sale_day,
        try_cast(regexp_extract(raw_sale_month, number, 1) AS INTEGER) AS sale_month,
        try_cast(regexp_extract(raw_sale_year, number, 1) AS INTEGER) AS sale_year,
        left(raw_branch_name, 200) AS branch_name,
        left(raw_dealer_name, 200) AS dealer_name,
        left(raw_product_name, 200) AS product_name
    FROM picked
), parsed AS (
    SELECT *,
        CASE
            WHEN raw_revenue IS NOT NULL AND revenue IS NULL THEN 'revenue'
            WHEN raw_units_sold IS NOT NULL AND units_sold IS NULL THEN 'units_sold'
            WHEN raw_sale_day IS NOT NULL AND sale_day IS NULL THEN 'sale_day'
            WHEN raw_sale_month IS NOT NULL AND sale_month IS NULL THEN 'sale_month'
            WHEN raw_sale_year IS NOT NULL AND sale_year IS NULL THEN 'sale_year'
        END AS unconverted,
        CASE
            WHEN names IS NULL
                OR list_sort([n FOR n IN names IF list_contains(wanted, n)]) <> list_sort(wanted)
                THEN 'header'
            WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN unconverted IS NOT NULL THEN 'number'
        END AS reason
    FROM typed
)
