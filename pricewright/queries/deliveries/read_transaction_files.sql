-- Uses: accepted_csv_records
SELECT file_name, line_no, order_id, user_id, product_id, price, quantity, ts, channel
FROM accepted_csv_records
WHERE feed = 'raw_transactions'
