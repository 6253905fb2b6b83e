import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_documents, write_corpus
from txnscreen.llm.bpe.vocabulary import Vocabulary, default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, spark):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, spark):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
