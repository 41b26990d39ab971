"""Readers and writers: landed tables, export files, the snapshot store, published artifacts."""
