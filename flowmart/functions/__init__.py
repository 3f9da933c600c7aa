"""Scalar column expressions: times, amounts, text, ratios and nested fields."""
