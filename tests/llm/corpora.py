"""Small invented corpora for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "***",
    "one",
    "ünï çödé 漢字 👩‍👩‍👧",
    "x" * 50_000,
    "a b " * 20_000,
    "\x00 control \x1f",
    "same text here",
] + ["same text here"]

WORDS = {
    "en": "the of and to in is that it was for on are with as they be at this have from or had by not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split(),
}


def sentence(random: random.Random, lang: str, n: int) -> str:
    """Made-up prose: common words of the language mixed with invented ones."""
    syllables = {"en": ["sh", "ou", "ing", "er", "th"], "de": ["sch", "ung", "ei", "ß", "ä"]}[lang]
    word = lambda: random.choice(WORDS[lang]) if random.random() < 0.6 else "".join(
        random.choices(syllables + ["a", "n", "t"], k=4)
    )
    return " ".join(word() for _ in range(n)).capitalize() + "."


def prose(seed: int, lang: str = "en", words: int = 60) -> str:
    generator = random.Random(seed)
    return "\n".join(sentence(generator, lang, words // 3) for _ in range(3))


def junk(seed: int, words: int = 60) -> str:
    """Text deliberately spoilt for the test: every word carries symbols."""
    return " ".join(f"{w}$$$" if i % 2 else f"{w}%%%" for i, w in enumerate(prose(seed, words=words).split()))


def documents(spark, rows, columns="doc_id long, text string, lang string, source string"):
    return spark.createDataFrame(rows, columns)


def odd_documents(spark):
    """NULLs, empty and very long texts, repeated rows and columns named like results."""
    rows = [(i, t, None, None, "mine", -1.0) for i, t in enumerate(ODD_TEXTS)] + [
        (3, "***", None, None, "mine", -1.0),
        (None, "no id", None, "s", None, None),
    ]
    return documents(spark, rows, "doc_id long, text string, lang string, source string, kept string, score double")
