"""Dry runs of the write jobs, for previewing a drop's effect on a warehouse.

Each function takes a capture: a folder containing an archived drop and a warehouse or an extract.
It runs the real job on a copy in scratch storage and returns the job's output. The capture
itself is never modified.
"""
