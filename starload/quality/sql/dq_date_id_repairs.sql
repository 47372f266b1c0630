WITH sales AS (
    SELECT date_id, coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS is_valid,
        CASE WHEN sale_year BETWEEN 1900 AND 2100
            THEN try_cast(sale_year || '-' || sale_month || '-' || sale_day AS DATE)
        END AS calendar_date,
        regexp_extract(trim(date_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
            '^[Dd][Tt]0*([0-9]{1,5})$', 1) AS digits
    FROM source_cars
), usual AS (
    SELECT calendar_date, first(date_id ORDER BY votes DESC, date_id) AS by_calendar
    FROM (SELECT calendar_date, date_id, count(*) AS votes FROM sales WHERE is_valid GROUP BY ALL)
    GROUP BY calendar_date
)
SELECT date_id, calendar_date, count(*) AS row_count,
    'DT' || lpad(nullif(digits, ''), 5, '0') AS by_spelling, by_calendar
FROM sales LEFT JOIN usual USING (calendar_date)
WHERE NOT is_valid
GROUP BY ALL
