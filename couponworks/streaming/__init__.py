"""Structured Streaming jobs that update results incrementally as files arrive.

Each job owns one output directory, which also holds its checkpoint. Restarting a job on the
same directory resumes it with exactly-once semantics.
"""
