"""Structured Streaming jobs: rows arrive in micro-batches and the sinks hold
the same result a batch job gives on the whole input.

Where a row replaces another (a re-delivered export, a smaller id for a
duplicate group), both are kept at first and the reader of the sink resolves
them, so replaying a batch after a failure changes nothing. Arrived batches are
merged as they gather. Streaming
state (offsets, aggregation and de-duplication state) lives in the query's
checkpoint location.
"""
