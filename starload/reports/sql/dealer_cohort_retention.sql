WITH RECURSIVE tidy AS (
    SELECT * REPLACE (
        translate(trim(dealer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS dealer_id,
        translate(trim(dealer_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS dealer_name
    )
    FROM source_cars
), aliases AS (
    SELECT DISTINCT dealer_id, nullif(dealer_name, '') AS dealer_name FROM tidy WHERE dealer_id <> ''
), reached(dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM aliases
    UNION
    SELECT r.dealer_id, b.dealer_id
    FROM reached r JOIN aliases a ON a.dealer_id = other JOIN aliases b USING (dealer_name)
), purchases AS (
    SELECT dealer, revenue, date_trunc('quarter', make_date(sale_year, sale_month, 1)) AS quarter
    FROM tidy JOIN (SELECT dealer_id, min(other) AS dealer FROM reached GROUP BY ALL) USING (dealer_id)
    WHERE revenue > 0 AND units_sold > 0
        AND sale_year BETWEEN 1900 AND 2100 AND sale_month BETWEEN 1 AND 12
), dealers AS (
    SELECT dealer, min(quarter) AS cohort FROM purchases GROUP BY ALL
), calendar AS (
    SELECT cohort, members,
        unnest(range(date_diff('quarter', cohort, (SELECT max(quarter) FROM purchases)) + 1)) AS since
    FROM (SELECT cohort, count(*) AS members FROM dealers GROUP BY ALL)
), activity AS (
    SELECT cohort, date_diff('quarter', cohort, quarter) AS since, dealer, revenue
    FROM purchases JOIN dealers USING (dealer)
)
SELECT cohort::DATE AS first_quarter, since::INTEGER AS quarters_since,
    count(DISTINCT dealer) AS active_dealers, coalesce(sum(revenue), 0)::BIGINT AS revenue,
    count(DISTINCT dealer) / any_value(members) AS retention
FROM calendar LEFT JOIN activity USING (cohort, since)
GROUP BY ALL
