"""Readers and record sources: citation files, snapshots, XML and item tables."""
