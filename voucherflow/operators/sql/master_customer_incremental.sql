{{_customer_model}}
SELECT * FROM master_customer
