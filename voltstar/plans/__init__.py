"""Composed jobs: transforms, dimensions, fact loads, reports and runnable jobs."""
