"""Streaming jobs that incrementally update stored results as data arrives.

Deliveries can be weeks late and none may be dropped, so there are no watermarks. Every job is
independent of input order and batch boundaries, and replaying a batch is idempotent.
"""
