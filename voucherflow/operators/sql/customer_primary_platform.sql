{{_customer_model}}
SELECT user_uuid, primary_platform FROM primary_platform
