import pytest


@pytest.fixture()
def texts(spark):
    """Made-up documents with an extra column whose name an operator uses itself."""

    def make(rows, start=0):
        data = [(start + i, t, "x") for i, t in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, fp string")

    return make
