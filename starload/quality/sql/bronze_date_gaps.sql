WITH copied AS (
    SELECT DISTINCT try_cast(date_id[3:] AS INTEGER) AS number
    FROM bronze_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
), missing AS (
    SELECT printf('DT%05d', number) AS date_id, number - row_number() OVER (ORDER BY number) AS gap
    FROM (SELECT unnest(range(min(number), max(number))) AS number FROM copied)
    ANTI JOIN copied USING (number)
)
SELECT min(m.date_id) AS first_date_id, max(m.date_id) AS last_date_id,
    count(DISTINCT m.date_id)::INTEGER AS missing_dates, count(s.date_id) AS source_rows
FROM missing m LEFT JOIN source_cars s ON s.date_id = m.date_id
GROUP BY gap
