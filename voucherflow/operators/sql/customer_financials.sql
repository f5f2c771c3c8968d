{{_customer_model}}
SELECT * FROM financials
