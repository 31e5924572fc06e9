"""Fixtures for the corpus operator tests."""

import pytest
from corpora import SCHEMA


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for three-partition document DataFrames from dicts or texts (IDs from 0)."""

    def build_documents(rows, schema=SCHEMA):
        rows = [
            row if isinstance(row, dict) else {"doc_id": doc_id, "text": row}
            for doc_id, row in enumerate(rows)
        ]
        return table(schema, rows).repartition(3)

    return build_documents
