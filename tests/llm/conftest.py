import pytest

#: Columns that operators must carry or ignore, with names that their own columns use.
EXTRA = "doc_id long, text string, lang string, source string, n long, node long, shard string, key string, count string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from texts or (doc_id, text) pairs, all made up."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(d, t, None if i % 5 == 4 else "en", f"s{i % 2}", 7, None, "x", "k", "c") for i, (d, t) in enumerate(rows)], EXTRA)
    return make
