"""Operators Spark lacks as a single call, built from DataFrame primitives."""
