import pytest

pytest.register_assert_rewrite("tests.register", "tests.shapefile_bytes")
