"""Streaming jobs that update tables incrementally as files arrive.

Records can arrive weeks late and must not be dropped, so no job uses a watermark. Each job's output is
independent of arrival order, batch boundaries, duplicate delivery and restarts.
"""
