"""Batch jobs that compose operators and handle staging, persistence and recovery."""
