-- Sales rows of the categories headphones and speakers.
SELECT * FROM daily_sales WHERE category IN ('headphones', 'speakers')
