-- distinct age group values, null included
SELECT DISTINCT age_group FROM customers
