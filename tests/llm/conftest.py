import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [(doc_id, 1, 0) for doc_id in range(40)]
    labels += [
        (0, None, None),
        (5, 0, 1),
        (21, 1, 0),
        (22, 7, -1),
        (None, 0, 1),
        (999, 0, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
