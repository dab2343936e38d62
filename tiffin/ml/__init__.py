"""Predictive models for orders and customers. Features come from joins and aggregations, and MLlib fits the models."""
