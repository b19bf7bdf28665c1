"""The tag co-occurrence graph, repository rename chains, and supporting graph algorithms.

Graphs stay distributed: each step is a join and an aggregation whose result is checkpointed to
shared storage, so losing an executor requires recomputing at most one step.
"""
