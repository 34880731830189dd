-- The stored records, which have no batch number, and all that came later.
SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_batches
