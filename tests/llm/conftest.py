"""The checkpoint folder that the operators need."""

from __future__ import annotations

import pytest

from wardline.session import checkpoint_root


@pytest.fixture(autouse=True)
def _checkpoints(spark):
    checkpoint_root(spark)
