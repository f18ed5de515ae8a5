WITH gaps AS (
    SELECT DISTINCT product_category_name FROM products
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
), gap_products AS (
    SELECT DISTINCT p.product_category_name, p.product_id
    FROM products p JOIN gaps g ON p.product_category_name = g.product_category_name
)
SELECT g.product_category_name,
       (SELECT COUNT(*) FROM gap_products gp WHERE gp.product_category_name = g.product_category_name) AS products,
       (SELECT COUNT(*) FROM order_items i WHERE i.product_id IN
            (SELECT product_id FROM gap_products gp WHERE gp.product_category_name = g.product_category_name)) AS item_rows
FROM gaps g
