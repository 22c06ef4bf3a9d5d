"""Structured Streaming jobs that keep stored results up to date.

No job uses a watermark: exports are corrected days later, and late rows must not be dropped.
Results do not depend on arrival order, batch sizes or restarts.
"""
