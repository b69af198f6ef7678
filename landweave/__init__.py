"""Build, validate and publish the layers of a protected-land register on Spark."""

from landweave.session import attach, build_session

__all__ = ["attach", "build_session"]
