"""Fixtures for building small test corpora."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, build_edge_case_corpus, write_corpus


@pytest.fixture
def texts(frame):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture
def documents(frame):
    """Build a multi-partition documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return lambda *rows: frame(DOCUMENTS_SCHEMA, *rows).repartition(3)


@pytest.fixture(scope="session", params=["sample", "odd"])
def corpus_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    return write_corpus(tmp_path_factory.mktemp("corpus"), *build_edge_case_corpus())
