"""Structured Streaming versions of the loads, reading files as they arrive in a folder.

None of the jobs uses a watermark: sales rows can arrive days late, and none may be dropped.
State could therefore never be evicted, so it is kept in tables instead of the state store.
"""
