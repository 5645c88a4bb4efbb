"""Readers and writers for the drop folder, the published batches and stored tables."""
