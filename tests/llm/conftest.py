from __future__ import annotations

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def corpora(exports, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic, edge-case and empty corpora (documents, labels and embeddings)."""
    return {
        "small": exports["small"],
        "awkward": write_corpus(tmp_path_factory.mktemp("awkward_corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True),
    }
