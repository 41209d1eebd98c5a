"""Structured Streaming jobs over incoming log lines.

Each job returns a ``DataStreamWriter``; the caller picks a trigger and starts it. CDNs deliver
lines hours or days late, and none may be dropped, so no job uses a watermark. Jobs whose state
would grow with the input store it in their output table and read back only the part they need.
"""
