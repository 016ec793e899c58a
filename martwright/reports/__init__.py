"""Data mart reports on sales, products, customers, deliveries, reviews and geography."""
