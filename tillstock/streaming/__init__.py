"""Tables updated incrementally from incoming files with Structured Streaming.

Rows and cancellations may arrive months late, so no stream uses a watermark. Each table matches its
batch report over all data received, regardless of micro-batch boundaries, restarts and replays.
"""
