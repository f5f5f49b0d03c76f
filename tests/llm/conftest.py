"""Small documents that the tests build, odd ones included."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the of th er on an ing ed".split(), "de": "der und sch ein ich ung ver keit".split(), "fr": "le de eau ieu que ment ou é".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up text, the same for the same seed."""
    rng = random.Random(f"{seed}-{lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Prose in three languages with copies, edited copies, nulls, empty and very long texts."""
    rows = [(i, prose(i, 30 + 7 * i % 90, lang), lang, f"src{i % 5}", 0) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    rows += [(100 + i, rows[3][1], "en", "src1", None) for i in range(12)]  # exact copies
    rows += [(120 + i, rows[6][1] + f" end{i}", None, None, 1) for i in range(4)]  # near copies
    rows += [(200, None, None, None, None), (201, "", "en", "src0", 0), (202, "   \n ", "en", "src0", 5), (203, "12 % 34", None, "src0", 7)]
    rows += [(300, prose(300, 30_000), "en", "src2", None), (301, "a" * 50_000, "en", "src2", None), (302, "Ça <s> İstanbul Σίσυφος ½ 你好", "fr", "src3", None)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
