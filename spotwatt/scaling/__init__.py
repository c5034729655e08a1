"""Joins, windows and aggregations that handle data skew caused by hot keys."""
