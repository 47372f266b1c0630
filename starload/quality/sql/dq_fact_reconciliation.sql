WITH b AS (
    SELECT model_id, branch_id, dealer_id, date_id,
        sum(revenue)::BIGINT AS bronze_revenue, sum(units_sold)::BIGINT AS bronze_units
    FROM bronze_cars
    GROUP BY ALL
), f AS (
    SELECT model_id, branch_id, dealer_id, date_id,
        sum(revenue)::BIGINT AS fact_revenue, sum(units_sold)::BIGINT AS fact_units
    FROM gold_fact
    LEFT JOIN gold_model USING (dim_model_key)
    LEFT JOIN gold_branch USING (dim_branch_key)
    LEFT JOIN gold_dealer USING (dim_dealer_key)
    LEFT JOIN gold_date USING (dim_date_key)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(b.model_id, f.model_id) AS model_id,
        coalesce(b.branch_id, f.branch_id) AS branch_id,
        coalesce(b.dealer_id, f.dealer_id) AS dealer_id,
        coalesce(b.date_id, f.date_id) AS date_id,
        bronze_revenue, bronze_units, fact_revenue, fact_units,
        CASE
            WHEN f.date_id IS NULL THEN 'missing_in_fact'
            WHEN b.date_id IS NULL THEN 'missing_in_bronze'
            WHEN bronze_revenue IS DISTINCT FROM fact_revenue
                OR bronze_units IS DISTINCT FROM fact_units THEN 'differs'
        END AS status
    FROM b FULL JOIN f
        ON b.model_id IS NOT DISTINCT FROM f.model_id
        AND b.branch_id IS NOT DISTINCT FROM f.branch_id
        AND b.dealer_id IS NOT DISTINCT FROM f.dealer_id
        AND b.date_id IS NOT DISTINCT FROM f.date_id
)
SELECT *
FROM compared
WHERE status IS NOT NULL
    AND date_id IN (SELECT date_id FROM b) AND date_id IN (SELECT date_id FROM f)
