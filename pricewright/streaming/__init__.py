"""Structured Streaming jobs that incrementally update stored tables as sales, prices and files arrive.

No job uses a watermark, because an order correction can arrive months late and must never be dropped.
Spark's state store holds fixed-size state per order, so stored tables are queried only for the few
orders that a micro-batch corrects. Each result matches the batch result over all data received,
regardless of batch boundaries or arrival order.
"""
