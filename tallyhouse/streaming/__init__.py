"""Structured Streaming implementations of the loads.

Row versions can arrive months late and must not be dropped, so no watermark could safely evict their state.
These jobs therefore keep their state in tables rather than in the state store, and apply each micro-batch
with the same merge logic as the scheduled loads.
"""
