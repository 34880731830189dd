WITH raw_customers AS ${all_customer_records}
SELECT * FROM ${current_customers}
