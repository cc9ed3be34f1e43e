"""Readers and writers: raw trips and side tables in, files and database tables out."""
