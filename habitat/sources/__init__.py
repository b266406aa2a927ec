"""Raw inputs, delivered-file readers, sinks and shared storage locations."""
