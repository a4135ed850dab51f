import os

import pytest


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; language and source follow the id."""
    def build(rows):
        full = [(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
