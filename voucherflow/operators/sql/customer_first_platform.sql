{{_customer_model}}
SELECT user_uuid, first_platform FROM first_platform
