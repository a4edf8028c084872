-- The facts of known products, each with its product's attributes and its profit.
SELECT f.*, product_name, category, subcategory, net_amount - quantity * cost::DECIMAL(38, 4) AS row_profit
FROM {{ facts }} f JOIN {{ dim_product_load }} p ON f.product_id = p.product_id
