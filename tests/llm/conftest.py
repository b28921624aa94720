"""The stored tables that the corpus tests read."""

import os

import pytest


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path
