"""Structured Streaming jobs that update results incrementally between full runs.

Each takes one or two streams from ``arrivals``, the static tables and an output folder, and returns a ``StreamJob``.
The folder holds the results and the checkpoint, so a job restarted with the same folder resumes where it stopped.
No job uses a watermark: HR backdates rows by years, and late data must never be dropped.
"""
