import pytest

DOCS = "doc_id long, text string, lang string"


@pytest.fixture
def docs(spark):
    """Build documents from texts; ids count from 1."""
    return lambda *texts: spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts, 1)], DOCS)
