-- The current email, name and zip in the form in which customers are compared.
SELECT customer_id, nullif(lower(trim(COLUMNS(['email', 'name', 'zip']), ' ')), '')
FROM ${current_records}
