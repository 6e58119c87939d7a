-- uses: load_warehouse
SELECT
    department_name,
    row_number() OVER (
        PARTITION BY department_name ORDER BY total_sales DESC, product_key
    )::INT AS sales_rank,
    * EXCLUDE (department_name, product_key)
FROM (
    SELECT
        product_key,
        department_name,
        product_card_id,
        product_name,
        count(*) AS shipments,
        count(*) FILTER (delivery_status_binary = 1) AS delayed,
        sum(sales::DECIMAL(38, 4))::DOUBLE AS total_sales,
        sum(profit_per_order::DECIMAL(38, 4))::DOUBLE AS total_profit
    FROM load_warehouse
    JOIN dim_product USING (product_key)
    WHERE product_card_id IS NOT NULL AND department_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
