WITH members AS (
    SELECT branch_id,
        first(branch_name ORDER BY date_id DESC NULLS LAST, branch_name DESC)
            FILTER (branch_name IS NOT NULL) AS branch_name
    FROM bronze_cars
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT dim_branch_key, g.branch_id,
    CASE WHEN m.branch_id IS NULL THEN g.branch_name ELSE m.branch_name END AS branch_name,
    dim_branch_key AS stored_key,
    CASE WHEN m.branch_id IS NOT NULL AND m.branch_name IS DISTINCT FROM g.branch_name
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM gold_branch g LEFT JOIN members m ON g.branch_id = m.branch_id
UNION ALL
SELECT (SELECT coalesce(max(dim_branch_key), 0) FROM gold_branch)
        + row_number() OVER (ORDER BY branch_id),
    branch_id, branch_name, NULL, 'inserted'
FROM members ANTI JOIN gold_branch USING (branch_id)
