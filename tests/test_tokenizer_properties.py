"""The Spark tokenisers agree with plain-Python versions on random text."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from textrate.functions.text import BASE_STOP_WORDS, EXTENDED_STOP_WORDS
from textrate.operators.text import token_occurrences, with_tokens

ASCII_WS = " \t\n\x0b\x0c\r"
ALPHABET = st.sampled_from(
    list("abcXYZ019") + list(ASCII_WS) + list(string.punctuation) + ["é", "ß", " ", " ", "漢"]
)
WORDS = st.sampled_from(["the", "The", "it", "NA", "%", "@", "..........", "isn't", "café", "good<br", "10/10"])
TEXT = st.lists(st.one_of(WORDS, st.text(ALPHABET, max_size=6)), max_size=12).map(
    lambda parts: " ".join(parts))


def py_whitespace(text):
    return [t for t in re.split("[" + re.escape(ASCII_WS) + "]+", text) if t]


def py_clean(text):
    out = []
    for tok in py_whitespace(text):
        t = "".join(ch for ch in tok if ch not in string.punctuation)
        if t and t not in EXTENDED_STOP_WORDS:
            out.append(t)
    return out


def py_alpha(text):
    runs = re.findall("[a-zA-Z]+", text)
    return [r.lower() for r in runs if len(r) >= 3 and r not in BASE_STOP_WORDS]


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=8))
def test_tokenizers_match_python(spark, texts):
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string")
    expected = {"whitespace": py_whitespace, "clean": py_clean, "alpha": py_alpha}
    for name, fn in expected.items():
        arrays = {r["doc_id"]: list(r["tokens"]) for r in with_tokens(docs, name).collect()}
        occ = {}
        for r in token_occurrences(docs, name).collect():
            occ.setdefault(r["doc_id"], []).append(r["term"])
        for i, t in enumerate(texts):
            assert arrays[str(i)] == fn(t), (name, t)
            assert sorted(occ.get(str(i), [])) == sorted(fn(t)), (name, t)
