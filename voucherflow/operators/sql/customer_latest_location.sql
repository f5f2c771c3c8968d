{{_customer_model}}
SELECT user_uuid, customer_city, customer_country FROM master_customer
