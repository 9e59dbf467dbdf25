import pytest

from tests.llm.corpora import make_edge_case_documents, write_data_folder


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(0, 1), (0, 0), (1, None), (None, 1), (2, 1), (2, 1), (9999, 0)]
    return write_data_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
