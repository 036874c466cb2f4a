"""Small made-up documents, with odd rows, for the language-model jobs."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
# Made up for the tests: two invented languages that share few words.
WORDS = {
    "aa": "the of and river stone window garden morning letter paper walking slowly under bright".split(),
    "bb": "der und haus berg wasser fenster brief morgen langsam unter licht geht schnell ein".split(),
}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    text = [rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en", "ing"]) for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 12]) + "." for i in range(0, words, 12))


def rows() -> list[tuple]:
    texts = [prose(i, 80 + i, "aa" if i % 2 else "bb") for i in range(40)]
    near = texts[3].split(" ")
    near[40] = "changed"
    texts += [texts[3], " ".join(near), None, "", " \n\t", "one two", "one two", "!!! 123", texts[5] + "\n" + texts[6]]
    texts.append(prose(99, 6000))
    made = [(i, t, "aa" if i % 2 else "bb", "s", len(t or "")) for i, t in enumerate(texts)]
    return made + [made[7], (None, texts[9], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
