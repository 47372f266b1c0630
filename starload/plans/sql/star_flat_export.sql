SELECT model_id, branch_id, dealer_id, date_id, model_category, branch_name, dealer_name,
    revenue, units_sold, rev_per_unit
FROM gold_fact
LEFT JOIN gold_model USING (dim_model_key)
LEFT JOIN gold_branch USING (dim_branch_key)
LEFT JOIN gold_dealer USING (dim_dealer_key)
LEFT JOIN gold_date USING (dim_date_key)
