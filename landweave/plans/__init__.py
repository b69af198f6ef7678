"""The register's jobs, declared as DataFrame plans over its tables."""
