import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows, spread over three partitions."""

    def build(rows):
        full = [(*row, "en", "site")[:4] if len(row) < 4 else row for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string").repartition(3)

    return build
