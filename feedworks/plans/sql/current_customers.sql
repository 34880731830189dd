SELECT customer_id, name, email, signup_date, record_version, city, state, zip, tag_count, tag_list
FROM ${current_records}
