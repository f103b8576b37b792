"""Structured Streaming versions of the jobs, which update output tables incrementally as rows arrive.

Quotes may arrive days late and must still be processed, so no job uses a watermark. Each micro-batch processes only
the affected keys, and the final tables do not depend on arrival order or batch boundaries.
"""
