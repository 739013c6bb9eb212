"""Readers and writers: archive tables, raster files, the work folder."""
