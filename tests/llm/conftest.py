import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source), with extra
    columns whose names operators use inside."""
    def make(rows):
        rows = [(*r, "s")[:3] for r in rows]
        return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                     "doc_id long, text string, source string, body string, hash long")
    return make
