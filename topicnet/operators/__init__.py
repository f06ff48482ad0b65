"""Distributed operators on label records and topic graphs."""
