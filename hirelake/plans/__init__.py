"""Runnable jobs: each function takes a session and the folder holding the
hiring tables (plus optional parameters) and returns the job's result."""
