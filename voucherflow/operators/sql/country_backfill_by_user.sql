SELECT user_uuid, customer_country FROM country_backfill
