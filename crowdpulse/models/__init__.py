"""Sender and audience behaviour models, trained with Spark aggregations and MLlib."""
