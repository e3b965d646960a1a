"""Streaming jobs that incrementally update lake tables as trips arrive.

No job uses a watermark. Trips can arrive months late and timestamps can be years off in either
direction, so any watermark would drop valid records. Results are independent of arrival order,
batch sizes and restarts.
"""
