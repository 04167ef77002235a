"""Sources of products, customers, orders and order lines: CSV files, databases and REST APIs."""
