import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

#: Texts with nulls, empties, repeats, odd white space and characters outside ASCII; made up for the tests.
ODD = [(1, None), (2, ""), (3, "   \n\t "), (4, "Öl  und Wasser\n\n ißt man nicht. "), (5, "the same text"), (6, "the same text"),
       (7, "The Same\ttext"), (8, "12345 !!! 678"), (9, "日本語 のテキスト 🙂🙂"), (10, "it's we'll x  y"), (None, "the same text"), (11, "a b c d e f g " * 3000)]


@pytest.fixture
def odd_docs(spark):
    """The odd texts with extra columns, one of which has the name of a result."""
    rows = [(i, t, "en", "src", k, "x") for k, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string").repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture
def data():
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)
