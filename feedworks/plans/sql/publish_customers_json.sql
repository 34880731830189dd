SELECT * EXCLUDE (address, tags), address IS NOT NULL AS has_address FROM ${flat_customers}
