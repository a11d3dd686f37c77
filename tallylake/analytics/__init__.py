"""Analytics for revenue, products, customers, receivables, shipping and the sales force."""
