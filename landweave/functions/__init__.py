"""Column functions on WKB polygons, evaluated in the executor JVMs."""
