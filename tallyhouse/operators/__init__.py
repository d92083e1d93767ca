"""Relational operators: DataFrame transformations that tolerate key skew."""
