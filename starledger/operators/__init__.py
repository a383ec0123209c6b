"""Relational building blocks and business operators over Spark DataFrames."""
