"""Structured Streaming jobs that update tables incrementally as files arrive.

Messages can arrive days late and be redelivered at any time, so no watermark is safe. To avoid an
unbounded state store, each job keeps its state in its output tables: a micro-batch is reduced,
merged with the affected part of the table, and committed together with its batch ID.
``watermarked`` provides lighter variants for feeds with bounded lateness.
"""
