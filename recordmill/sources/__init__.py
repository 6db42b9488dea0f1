"""Readers for the landing folder.

The landing folder arrives as two tables: ``landing_files`` (one row per file
with its path) and ``landing_lines`` (the raw bytes of every line of every
text file).  Each reader turns accepted files of one format into records in
long form: one row per ``(file_id, record_no, field, value)``.
"""
