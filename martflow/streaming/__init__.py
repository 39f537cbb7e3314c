"""Structured Streaming and incremental versions of the jobs.

Every streaming job here uses one exactly-once pattern.  A micro-batch first
writes what it contributes (rows or partial sums) to a folder named after its
batch id, overwriting that folder, so a batch replayed after a failure
replaces its own output instead of adding to it.  It then rebuilds only the
date partitions it touched, from all contributions so far, with dynamic
partition overwrite.  Structured Streaming's checkpoint records which input
files each batch took and which batches committed, so a restarted job resumes
after the last committed batch and never skips or repeats a file.  All state
lives in the shared folder, not in executor memory.
"""
