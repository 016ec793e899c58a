SELECT * FROM fulfillment_upsert WHERE action != 'kept'
EXCEPT
SELECT *, 'updated' FROM fact_order_fulfillment
