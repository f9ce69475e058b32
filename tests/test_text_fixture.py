"""Tokenisers on small texts covering punctuation, digits, HTML breaks,
non-ASCII letters, mixed whitespace, stop words and empty text."""

import pytest

from textrate.functions.text import BASE_STOP_WORDS, EXTENDED_STOP_WORDS
from textrate.operators.text import token_occurrences, whitespace_tokens_without_stop_words, with_tokens

CASES = [
    ("The plot isn't bad, the END!",
     ["The", "plot", "isn't", "bad,", "the", "END!"],
     ["the", "plot", "isn", "bad", "end"],
     ["The", "plot", "isnt", "bad", "END"]),
    ("NA 10/10 % café", ["NA", "10/10", "%", "café"], ["caf"], ["1010", "café"]),
    ("good<br />film", ["good<br", "/>film"], ["good", "film"], ["goodbr", "film"]),
    (" fun\tfun\nok ", ["fun", "fun", "ok"], ["fun", "fun"], ["fun", "fun", "ok"]),
    ("it is", ["it", "is"], [], []),
    ("", [], [], []),
    ("a\u00a0b\x0bc", ["a\u00a0b", "c"], [], ["a\u00a0b", "c"]),  # a no-break space is a token character
    ("..........  @ ...", ["..........", "@", "..."], [], []),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(str(i), text) for i, (text, *_rest) in enumerate(CASES)] + [("null", None)]
    return spark.createDataFrame(rows, "doc_id string, text string")


def _tokens(df):
    return {r["doc_id"]: list(r["tokens"]) for r in df.collect()}


@pytest.mark.parametrize("tokenizer,column", [("whitespace", 1), ("alpha", 2), ("clean", 3)])
def test_array_tokenizers(docs, tokenizer, column):
    got = _tokens(with_tokens(docs, tokenizer))
    for i, case in enumerate(CASES):
        assert got[str(i)] == case[column], (tokenizer, case[0])
    assert got["null"] == []


@pytest.mark.parametrize("tokenizer", ["whitespace", "alpha", "clean"])
def test_occurrences_agree_with_arrays(docs, tokenizer):
    arrays = _tokens(with_tokens(docs, tokenizer))
    occ = {}
    for r in token_occurrences(docs, tokenizer).collect():
        occ.setdefault(r["doc_id"], []).append(r["term"])
    for doc_id, tokens in arrays.items():
        assert sorted(occ.get(doc_id, [])) == sorted(tokens)


def test_remove_stopwords_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("1", "The it, it is the NA")], "doc_id string, text string")
    got = _tokens(whitespace_tokens_without_stop_words(df))
    assert got["1"] == ["The", "it,", "NA"]


def test_stop_lists():
    assert len(BASE_STOP_WORDS) == 120 and len(set(BASE_STOP_WORDS)) == 120
    assert EXTENDED_STOP_WORDS[120:] == ["NA", "..........", "%", "@"]
