"""Structured Streaming versions of the collection and cleaning jobs.

Landing tables only grow, so each job reads its table as a stream of appended
files and keeps its result current. Stateless jobs (response flattening) append
to a file sink; keyed jobs keep per-key state in the state store and write an
upsert log or a rewritten work list per micro-batch. Every sink is written with
a checkpoint and per-epoch idempotent output, so a restart neither loses nor
repeats rows.
"""
