"""Models trained on sales data: churn, revenue, demand, preferences and price elasticity."""
