"""Batch jobs over feature views: retrieval, serving, materialization and maintenance."""
