"""Structured Streaming jobs for feeds with at-least-once delivery and late, out-of-order data.

Late rows must never be dropped, so a watermark cannot bound these jobs' state. State is
persisted in tables rather than kept on the executors.
"""
