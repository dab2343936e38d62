"""Scheduled warehouse jobs for report publishing, model training and batch inference.

These jobs read the silver and gold tables written by a refresh or incremental load, so orders are cleaned only once
and each job reads only the columns it needs.
"""
