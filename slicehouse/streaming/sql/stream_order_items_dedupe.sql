SELECT DISTINCT * FROM src_order_items
