SELECT * FROM ${ranked_customers} WHERE place = 1
