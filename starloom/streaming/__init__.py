"""Warehouse tables maintained incrementally from streams.

Late rows must never be dropped, so a watermark could never evict anything from a state store. State is
kept in warehouse tables instead. Each micro-batch only appends to them and prunes its reads to its own
keys; see ``starloom.storage.incremental``. Each step takes its tables as arguments, so a large deployment
can pass copies with finer partitioning, such as ``partition_by_day``.
"""
