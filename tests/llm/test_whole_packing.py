"""Packing of whole documents: the least number of sequences, every token once."""

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from textrate.llm.whole_packing import best_fit, fix_dominating, pack_whole_documents, plan_places
from textrate.llm.word_bpe import COMMON, word_encoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


def least_sequences(lengths, width):
    """By trying every set for the longest remaining piece."""

    @lru_cache(maxsize=None)
    def least(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best, stack = len(left), [(0, width - first, ())]
        while stack:
            at, room, used = stack.pop()
            best = min(best, 1 + least(tuple(x for i, x in enumerate(rest) if i not in used)))
            stack += [(i + 1, room - rest[i], (*used, i)) for i in range(at, len(rest)) if rest[i] <= room]
        return best

    return least(tuple(sorted(lengths, reverse=True)))


def test_fixed_sets_belong_to_a_best_solution():
    rng, fixed_some = random.Random(3), 0
    for _ in range(150):
        lengths = [rng.randrange(rng.choice([1, 3, 5]), 16) for _ in range(rng.randrange(1, 9))]
        counts = dict(Counter(lengths))
        fixed = fix_dominating(counts, 15)
        fixed_some += bool(fixed)
        left = [length for length, n in counts.items() for _ in range(n)]
        assert sum(n for n, _ in fixed) + least_sequences(left, 15) == least_sequences(lengths, 15)
        held = Counter(left)
        for n, items in fixed:
            held.update({length: n * each for length, each in items})
        assert held == Counter(lengths)
    assert fixed_some > 50


@pytest.mark.parametrize(("width", "n", "mean"), [(20, 60, 6), (4096, 5000, 900), (4096, 3000, 2500)])
def test_places_are_gapless_and_few(width, n, mean):
    lengths = np.clip(np.random.default_rng(0).exponential(mean, n).astype(int) + 1, 1, width)
    counts, sequences = Counter(lengths.tolist()), defaultdict(list)
    places = plan_places(counts, width)
    for length, many in counts.items():
        for sequence, offset in zip(*places.find(np.full(many, length), np.arange(many))):
            sequences[int(sequence)].append((int(offset), length))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= width
    assert len(sequences) <= -(-lengths.sum() // width) + 1
    assert sum(n for n, _ in best_fit(dict(counts), width)) >= len(sequences)


def test_plans_do_not_grow_with_the_number_of_pieces():
    assert len(plan_places({i: 10**9 for i in range(1, 4097)}, 4096).first) < 20_000


@needs_vocabulary
def test_word_tokens_equal_the_tokenizers_library():
    with open(PATH, encoding="utf-8") as f:
        encode = word_encoder(f.read())
    other, rng = Tokenizer.from_file(PATH), random.Random(5)
    texts = [f"a{c}b {c} {c}{c}1" for c in [*COMMON, "日", "Σ", "é", "🙂", " "]]
    parts = [" ", "  ", "\n", "The", "don't", "'S", "É", "12", "!?", "$", "<|endoftext|>", "ab" * 300, "</w>", "ß"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    for text in texts:
        assert encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_packed_documents_hold_every_token_once(odd_docs, no_docs):
    coder, width = Tokenizer.from_file(PATH), 64
    docs, fill = defaultdict(list), Counter()
    rows = odd_docs.unionByName(odd_docs.where("doc_id = 7")).repartition(3)
    for r in pack_whole_documents(rows, PATH, width=width).collect():
        assert r.start == r.piece * width and len(r.ids) == 4 * r.length
        docs[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        fill[r.sequence_id] += r.length
    for r in odd_docs.collect():
        want = [*coder.encode(r.text or "", add_special_tokens=False).ids, 1]
        if r.doc_id == 7:
            assert docs[7] == [(0, want)] * 2
        else:
            assert sum((ids for _, ids in sorted(docs[r.doc_id])), []) == want
    assert max(fill.values()) <= width and len(fill) == -(-sum(fill.values()) // width)
    assert pack_whole_documents(no_docs, PATH).count() == 0
