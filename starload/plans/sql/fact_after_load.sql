-- Given silver, the stored fact after its totals were merged in, by ids.
totals AS (
    SELECT model_id, branch_id, dealer_id, date_id,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM silver GROUP BY ALL
), stored AS (
    -- A stored row can be replaced only if each of its keys is null or the lowest of its id.
    SELECT model_id, branch_id, dealer_id, date_id, revenue, units_sold, rev_per_unit,
        f.dim_model_key IS NOT DISTINCT FROM
            (SELECT min(dim_model_key) FROM gold_model g WHERE g.model_id = gold_model.model_id)
        AND f.dim_branch_key IS NOT DISTINCT FROM
            (SELECT min(dim_branch_key) FROM gold_branch g WHERE g.branch_id = gold_branch.branch_id)
        AND f.dim_dealer_key IS NOT DISTINCT FROM
            (SELECT min(dim_dealer_key) FROM gold_dealer g WHERE g.dealer_id = gold_dealer.dealer_id)
        AND f.dim_date_key IS NOT DISTINCT FROM
            (SELECT min(dim_date_key) FROM gold_date g WHERE g.date_id = gold_date.date_id)
        AS replaceable
    FROM gold_fact f
    LEFT JOIN gold_model USING (dim_model_key)
    LEFT JOIN gold_branch USING (dim_branch_key)
    LEFT JOIN gold_dealer USING (dim_dealer_key)
    LEFT JOIN gold_date USING (dim_date_key)
)
SELECT *, revenue / nullif(units_sold, 0) AS rev_per_unit,
    CASE WHEN EXISTS (
        FROM stored s
        WHERE replaceable
            AND s.model_id IS NOT DISTINCT FROM t.model_id
            AND s.branch_id IS NOT DISTINCT FROM t.branch_id
            AND s.dealer_id IS NOT DISTINCT FROM t.dealer_id
            AND s.date_id IS NOT DISTINCT FROM t.date_id
    ) THEN 'updated' ELSE 'inserted' END AS outcome
FROM totals t
UNION ALL
SELECT * EXCLUDE (replaceable), 'kept'
FROM stored s
WHERE NOT replaceable OR NOT EXISTS (
    FROM totals t
    WHERE s.model_id IS NOT DISTINCT FROM t.model_id
        AND s.branch_id IS NOT DISTINCT FROM t.branch_id
        AND s.dealer_id IS NOT DISTINCT FROM t.dealer_id
        AND s.date_id IS NOT DISTINCT FROM t.date_id
)
