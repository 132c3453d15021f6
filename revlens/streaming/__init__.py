"""Structured Streaming versions of the ingest and report jobs.

Each job reads export files as they land in a folder, cleans them with the
same column expressions as the batch jobs, and keeps its output current.
Progress lives in the job's checkpoint folder, so a stopped job resumes where
it left off and a batch replayed after a failure is never counted twice.
"""
