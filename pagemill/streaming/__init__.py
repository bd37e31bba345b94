"""Streaming jobs that update tables as capture, link and item files arrive.

They watch the same input folders that the batch jobs read, and each resumes from its checkpoint in
the warehouse. None uses a watermark, because the fetcher may log rows arbitrarily late and late
data must not be dropped. Results are therefore independent of micro-batch boundaries, arrival
order and restarts.
"""
