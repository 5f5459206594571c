"""Readers and writers: landed tables, streams, snapshots, stored documents and study files."""
