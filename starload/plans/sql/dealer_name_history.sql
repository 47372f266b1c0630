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
)
SELECT dealer_id, (row_number() OVER in_turn)::INTEGER AS version_no, dealer_name,
    date_id AS valid_from, lead(date_id) OVER in_turn AS valid_to
FROM changes
WINDOW in_turn AS (PARTITION BY dealer_id ORDER BY date_id)
