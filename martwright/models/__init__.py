"""Models trained on order history for deliveries, reviews, categories, demand and buyers."""
