-- Uses: trimmed_sales
SELECT order_id, product_id, price, quantity, p5, p95 FROM trimmed_sales
