import pytest

from hrefinery.llm.corpus import DOCUMENTS_SCHEMA, read_documents
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def docs_of(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: frame(
        [make_document(*row) for row in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd_docs(frame):
    return with_conflicting_columns(
        frame(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def table_texts(spark, tables) -> dict[int, str]:
    """Return the sample corpus texts keyed by ``doc_id``, in ascending ID order."""
    return dict(
        sorted(
            (row.doc_id, row.text or "")
            for row in read_documents(spark, tables).collect()
        )
    )
