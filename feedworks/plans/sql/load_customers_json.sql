WITH raw_customers AS ${landed_customers}
SELECT * EXCLUDE (address, tags) FROM ${flat_customers}
