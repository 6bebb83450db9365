"""Readers and writers for delimited text files, text reports and the stored tables."""
