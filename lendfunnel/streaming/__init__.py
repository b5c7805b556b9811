"""Structured Streaming jobs that keep tables up to date between daily refreshes.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. Instead, state is
bounded by first filtering every stream to the campaign period.
"""
