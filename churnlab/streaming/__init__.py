"""Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``output`` and
returns its stored result. The ``*_writer`` functions return the same queries unstarted, for use
with other sources and triggers. No job uses a watermark, because late data must never be dropped.
"""
