"""Structured Streaming jobs that keep bars, panels and fetch status current as data lands."""
