"""Test suite for firmlake. Set ``TEST_DATA_DIR`` to the directory containing the sample snapshots."""

import pytest

pytest.register_assert_rewrite("tests.support")
