"""Clickstream and ad-click analytics for an online shop, built on Spark DataFrames and Structured Streaming."""
