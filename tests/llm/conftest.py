import pytest

from mindgauge.llm import bpe
from mindgauge.llm.pii.detector import Detector
from mindgauge.llm.queries import RANK_FILE, TOKENIZER_FILE
from mindgauge.llm.tables import read_documents, resolve_tokenizer_path
from tests.builders import read_rows


@pytest.fixture(scope="session")
def texts(data_dir):
    """Return the texts of the smallest corpus, sorted by `doc_id`."""
    rows = sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    return [row["text"] for row in rows]


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def detector(spark, data_dir):
    return Detector.bootstrap(read_documents(spark, data_dir))
