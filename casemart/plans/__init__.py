"""Warehouse write jobs and the orchestration of their publish steps."""
