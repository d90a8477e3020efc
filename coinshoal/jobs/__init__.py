"""Batch entry points. Each job reads its sources, writes to a target path and returns the written data.

No job deletes or overwrites existing files. ``years=None`` always means all years.
"""
