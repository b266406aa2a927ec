"""DataFrame plans of the warehouse: curated tables, indicators, reports and publishing."""
