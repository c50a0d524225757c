"""Relational operators: DataFrame -> DataFrame, all keyed by ``account_id``."""
