"""Readers and writers: landed tables, parsed pages, the registry, GeoJSON layers,
sales records and versioned output directories."""
