"""Tables updated incrementally by Structured Streaming as extracts arrive.

Rows can arrive up to two months late and may be duplicated. No stream uses a watermark, since late rows must count.
Every table converges to the same result regardless of input order and batching.
"""
