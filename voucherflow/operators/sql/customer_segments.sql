{{_customer_model}}
SELECT * FROM segments
