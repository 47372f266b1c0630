WITH named AS (
    SELECT *
    FROM gold_fact
    LEFT JOIN gold_model USING (dim_model_key)
    LEFT JOIN gold_branch USING (dim_branch_key)
    LEFT JOIN gold_dealer USING (dim_dealer_key)
    LEFT JOIN gold_date USING (dim_date_key)
), repaired AS (
    SELECT revenue, units_sold, rev_per_unit,
        [s.dim_model_key, s.dim_branch_key, s.dim_dealer_key, s.dim_date_key] AS old_keys,
        (SELECT min(dim_model_key) FROM gold_model g WHERE g.model_id = s.model_id) AS dim_model_key,
        (SELECT min(dim_branch_key) FROM gold_branch g WHERE g.branch_id = s.branch_id) AS dim_branch_key,
        (SELECT min(dim_dealer_key) FROM gold_dealer g WHERE g.dealer_id = s.dealer_id) AS dim_dealer_key,
        (SELECT min(dim_date_key) FROM gold_date g WHERE g.date_id = s.date_id) AS dim_date_key
    FROM named s
)
SELECT * EXCLUDE (old_keys),
    old_keys IS DISTINCT FROM [dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key] AS repointed
FROM repaired
