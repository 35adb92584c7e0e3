"""Declarative specs for data generation and transformation, defined as objects or plain data."""
