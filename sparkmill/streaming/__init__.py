"""Structured Streaming versions of the reports, for feeds that keep arriving.

Each ``start_*`` function takes a streaming DataFrame of lines
(``src_file, byte_pos, value``), a result folder and a checkpoint folder,
and starts a query.  Progress (which files were read) and operator state
live in the checkpoint folder, so a restarted query resumes where it
stopped and processes every file exactly once.  Results are written per
micro-batch under ``batch_id=<n>``; a replayed batch overwrites its own
folder, so the output is idempotent.  ``read_*`` functions assemble the
current result from those folders.
"""
