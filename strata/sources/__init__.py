"""Raw-layer layout and ingest of landing files."""
