"""Readers for input lists, gzip log files, stored gzip bytes and the tables of a data folder."""
