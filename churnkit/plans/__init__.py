"""Reports and jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Functions that must
write (training tables, quarantines, exports) write below the session's shared
work folder (see ``churnkit.session``) and return what they wrote, read back.
"""
