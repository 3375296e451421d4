"""Structured Streaming jobs.

Each ``start_...`` function takes a source, a target and a ``progress`` checkpoint folder, and
returns the running query. The query triggers every ten seconds or, with ``once``, processes the
backlog and stops. Restarting from the same checkpoint resumes it without losing or duplicating rows.
"""
