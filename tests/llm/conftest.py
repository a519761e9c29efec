import pytest

#: Columns whose names the operators use for their own results.
CLASHING = "fingerprint string, component_id long, hash long, length int, good int, n int, block int"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts or (id, text) pairs, with further columns that must not matter."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, "x", None, 1, 1, 1, 1, 1) for r in rows], f"doc_id long, text string, {CLASHING}")
    return make
