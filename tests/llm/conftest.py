from __future__ import annotations

import pytest

from musterbook.llm.blocks import BLOCK_BYTES_SETTING
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tables = {
        "documents": made_up.documents(),
        "benchmark": made_up.benchmark(),
        "embeddings": made_up.embeddings(),
    }
    return made_up.write_corpus(tmp_path_factory.mktemp("odd_corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture
def as_if_huge(settings, every_key_heavy):
    """Simulate a large, skewed corpus: many blocks, no automatic broadcast joins and nearly every key treated as hot."""
    settings({BLOCK_BYTES_SETTING: "1500"})


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    """Parametrize over the sample corpus, an edge-case corpus with large-scale code paths forced on, and an empty one."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(
        "sample_dir" if request.param == "sample" else f"{request.param}_corpus"
    )
