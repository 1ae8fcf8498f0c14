-- campaigns without a category apply to all categories
SELECT * REPLACE (coalesce(applicable_category, 'All Categories') AS applicable_category) FROM promotions
