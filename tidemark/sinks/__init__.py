"""Durable outputs: the model table and JSON reports."""
