WITH members AS (
    SELECT dealer_id,
        first(dealer_name ORDER BY date_id DESC NULLS LAST, dealer_name DESC)
            FILTER (dealer_name IS NOT NULL) AS dealer_name
    FROM bronze_cars
    WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id
)
SELECT dim_dealer_key, g.dealer_id,
    CASE WHEN m.dealer_id IS NULL THEN g.dealer_name ELSE m.dealer_name END AS dealer_name,
    dim_dealer_key AS stored_key,
    CASE WHEN m.dealer_id IS NOT NULL AND m.dealer_name IS DISTINCT FROM g.dealer_name
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM gold_dealer g LEFT JOIN members m ON g.dealer_id = m.dealer_id
UNION ALL
SELECT (SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dealer)
        + row_number() OVER (ORDER BY dealer_id),
    dealer_id, dealer_name, NULL, 'inserted'
FROM members ANTI JOIN gold_dealer USING (dealer_id)
