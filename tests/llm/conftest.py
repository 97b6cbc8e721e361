import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size long, _row string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts; the extra columns clash with names that operators use."""

    def build(texts, langs=None, sources=None, ids=None):
        n = len(texts)
        columns = (ids or range(n), texts, langs or ["en"] * n, sources or ["a"] * n, [7] * n, ["x"] * n, [None] * n)
        return spark.createDataFrame([*zip(*columns, strict=True)], COLUMNS)

    return build
