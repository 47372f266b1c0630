SELECT model_id, branch_id, dealer_id, date_id, count(*) AS row_count,
    count(DISTINCT (revenue, units_sold, sale_day, sale_month, sale_year,
        branch_name, dealer_name, product_name)) AS distinct_sales,
    count(DISTINCT batch_id) AS batch_count
FROM bronze_cars
GROUP BY ALL
HAVING count(*) >= 2
