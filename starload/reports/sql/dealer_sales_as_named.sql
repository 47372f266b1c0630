WITH daily AS (
    SELECT dealer_id, date_id, dealer_name
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND dealer_id IS NOT NULL
        AND dealer_name IS NOT NULL
    GROUP BY dealer_id, date_id, dealer_name
    QUALIFY row_number()
        OVER (PARTITION BY dealer_id, date_id ORDER BY count(*) DESC, dealer_name DESC) = 1
), changes AS (
    SELECT *
    FROM daily
    QUALIFY dealer_name
        IS DISTINCT FROM lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY date_id)
), versions AS (
    SELECT *, (row_number() OVER (PARTITION BY dealer_id ORDER BY date_id))::INTEGER AS version_no
    FROM changes
), sales AS (
    SELECT dealer_id, revenue, units_sold,
        CASE WHEN regexp_full_match(date_id, 'DT[0-9]{5}') THEN date_id END AS date_id
    FROM gold_fact
        LEFT JOIN gold_dealer USING (dim_dealer_key) LEFT JOIN gold_date USING (dim_date_key)
), stored AS (
    SELECT dealer_id, arg_min(dealer_name, dim_dealer_key) AS dealer_name
    FROM gold_dealer
    WHERE dealer_name IS NOT NULL
    GROUP BY ALL
)
SELECT s.dealer_id, coalesce(v.version_no, e.version_no) AS version_no,
    coalesce(v.dealer_name, e.dealer_name, d.dealer_name) AS dealer_name,
    CASE WHEN v.version_no IS NOT NULL THEN 'on_the_day'
        WHEN e.version_no IS NOT NULL THEN 'earliest'
        WHEN d.dealer_name IS NOT NULL THEN 'stored' END AS name_source,
    count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM sales s
    ASOF LEFT JOIN versions v ON s.dealer_id = v.dealer_id AND s.date_id >= v.date_id
    LEFT JOIN versions e ON s.dealer_id = e.dealer_id AND e.version_no = 1
    LEFT JOIN stored d ON s.dealer_id = d.dealer_id
GROUP BY ALL
