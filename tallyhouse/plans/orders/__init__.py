"""Wholesale order jobs covering orders, line items, customers and parts."""
