"""Declared schemas, readers and writers of exports, staging files and tables."""
