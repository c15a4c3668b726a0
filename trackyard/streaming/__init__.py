"""Structured Streaming jobs whose results are independent of arrival order and micro-batch boundaries.

Each job reads files incrementally from a directory and stores its checkpoint and tables under ``output``, so
rerunning it resumes from the checkpoint. By default it processes the available files and returns. Set ``every``
to a trigger interval such as ``30 seconds`` to keep polling for new files.
"""
