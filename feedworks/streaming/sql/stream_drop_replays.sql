SELECT DISTINCT * EXCLUDE (batch_no, received_at) FROM order_batches
