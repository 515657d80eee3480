"""Structured Streaming jobs.

Each job streams from an input folder and writes its results and checkpoint to an output folder. Restarting
with the same output folder resumes from the checkpoint. By default, a job processes all available input and
returns the current result; a ``TriggerConfig`` with an interval keeps it running.

Each job module has a companion ``_sql`` module that defines the final results in DuckDB SQL.
"""
