"""Directories and tables that stay consistent if a job fails partway through."""
