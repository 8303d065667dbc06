"""Expressions that run inside the JVM and work on batches and streams alike.

The large ones are written as SQL text, which reaches the JVM in one call where ``Column`` objects take
several calls per operator.
"""
