WITH balances AS (
    SELECT dealer_id, model_id, date_id, units_sold,
        sum(units_sold) OVER (PARTITION BY dealer_id, model_id ORDER BY date_id) AS balance
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
        AND dealer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold IS NOT NULL
)
SELECT dealer_id, model_id,
    sum(greatest(units_sold, 0))::BIGINT AS sold_units,
    sum(greatest(-units_sold, 0))::BIGINT AS returned_units,
    -min(balance)::BIGINT AS unmatched_units,
    min(date_id) FILTER (balance < 0) AS first_date_id
FROM balances
GROUP BY ALL
HAVING min(balance) < 0
