import hashlib

import pytest


@pytest.fixture(scope="session")
def sha():
    return lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (doc_id, text) pairs, with an extra column of a clashing name."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    return make
