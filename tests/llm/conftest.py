"""Fixtures for the text operators: small document tables that the tests make up."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs, in three partitions."""

    def build(texts, **columns):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        for name, value in columns.items():
            df = df.withColumn(name, value)
        return df

    return build
