"""Expressions, as columns or as SQL text. All are made of built-ins and run inside the JVM."""
