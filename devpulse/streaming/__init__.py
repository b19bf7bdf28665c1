"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows are never dropped and duplicates are counted once, so streams must track what they have
processed. This takes a few bytes per row in Spark's state store. State is looked up by key, so the
cost of a micro-batch scales with its own size rather than the full history. Where keys share a
state entry, a batch also incurs the cost of the other keys in the entries it accesses.
"""
