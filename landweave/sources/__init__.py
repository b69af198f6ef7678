"""Readers and writers for input tables, stored layers, Shapefiles, CSV and databases."""
