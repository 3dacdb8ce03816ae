SELECT * FROM new_customers
