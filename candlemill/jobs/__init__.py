"""Batch jobs that read one stage of the lake, write the next and report the results."""
