SELECT customer_id, zip, signup_date, coalesce(gender, 'Unknown') AS gender, coalesce(age_group, 'Unknown') AS age_group,
       coalesce(acquisition_channel, 'Unknown') AS acquisition_channel
FROM customers
