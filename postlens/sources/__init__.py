"""Readers and writers: landed page files, topic snapshots, the labelled store."""
