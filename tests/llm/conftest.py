import re

import pytest

WORDS = re.compile("[^\x20\x09-\x0D]+")

# Texts made up for the tests: odd white space, other scripts, repeats, and missing ones.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "One\x0btwo", "a b c", "A B C", "é É 漢字 한글", "x" * 50_000,
    "half ½ and \x1c split\x85here \xa0 there", "the cat sat on the mat " * 400, "don't WE'LL 123 4,5",
    "<|endoftext|> and <|startoftext|>", "İstanbul ΑΣ ǅ \x00 end", "line\nline\nline\n\n  line",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with extra columns whose names the operators use themselves."""
    rows = [(k, t, ("b", None, "a")[k % 3], "extra", k) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, size long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
