"""Incremental jobs that process all available files, checkpoint their progress and stop.

Rerunning a job with the same ``output`` or ``warehouse`` directory processes only new files.
"""
