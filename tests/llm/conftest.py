"""Fixtures shared by the corpus tests."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_texts_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-texts"), EDGE_CASE_TEXTS * 2)


@pytest.fixture(params=["sample_dir", "odd_texts_dir"])
def corpus_dir(request):
    """Corpus directory, parametrized over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
