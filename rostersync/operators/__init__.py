"""Job logic implemented as DataFrame transformations.

Operators do not write job output. Some materialize an intermediate table in the shared checkpoint
folder, so calling one may trigger Spark jobs.
"""
