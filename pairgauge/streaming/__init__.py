"""Structured Streaming jobs that update audits and monitors incrementally.

No job sets a watermark, because rows can arrive days late and must still be counted. State
therefore grows with the input and is kept in tables on shared storage rather than in the executors'
state store. A job's tables and checkpoint share one directory. Restarting with that directory
resumes the job, and retries are idempotent: a replayed batch overwrites its previous attempt.
"""
