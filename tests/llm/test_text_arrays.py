"""Words, n-grams and repetition facts against plain Python on texts made up for the test."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmetrics.llm.chunk_encoding import ChunkEncoder
from shopmetrics.llm.repetition import measure
from shopmetrics.llm.text_arrays import Runs, ngrams, pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.none() | st.text(alphabet="ab é\n\t#|\x0b 界.", max_size=60), max_size=12)


def scanned(texts, size=40):
    return pieces(pa.array(texts, type=pa.string()), size)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_are_found_in_every_text(texts):
    found = []
    for first, last, data, offsets in scanned(texts):
        runs = Runs(data, offsets)
        words = [data[i:j].tobytes().decode() for i, j in zip(runs.starts, runs.ends)]
        found += [words[i:j] for i, j in zip(runs.first[:-1], runs.first[1:])]
    assert found == [WORD.findall(t or "") for t in texts]


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 6), st.booleans())
def test_equal_ngrams_have_equal_hashes(texts, n, short):
    seen = {}
    for first, last, data, offsets in scanned(texts):
        runs = Runs(data, offsets)
        at, keys = ngrams(runs.hashes(), runs, n, short)
        got = list(zip(runs.text[at], keys.tolist()))
        want = []
        for i, text in enumerate(texts[first:last]):
            words = WORD.findall(text or "")
            grams = [tuple(words[k:k + n]) for k in range(len(words) - n + 1)]
            want += [(i, g) for g in grams or ([tuple(words)] if short and words else [])]
        assert [i for i, _ in got] == [i for i, _ in want]
        for (_, key), (_, gram) in zip(got, want):
            assert seen.setdefault(gram, key) == key
    assert len(set(seen.values())) == len(seen)


def plain_facts(text):
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(grams)
    repeated = {k for i, g in enumerate(grams) if times[g] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_repetition_facts(texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = []
    for _, _, data, offsets in scanned(texts):
        facts = measure(data, offsets, (5, 7))
        found += zip(*(np.asarray(facts[n]).tolist() for n in names))
    assert found == [plain_facts(t or "") for t in texts]


def test_chunk_encoder_forgets_without_changing_ids():
    calls = []

    def encode(words):
        calls.extend(words)
        return [np.frombuffer(word, dtype=np.uint8).astype("<u4").tobytes() for word in words]

    encoder = ChunkEncoder(bytes.split, encode, remembered=5)
    texts = [b"a bb ccc", b"", b"a a dddd", b"e f g h", b"a bb i", b"  ", b"a" * 5000, b"a ccc e"]
    for _ in range(3):
        for text in texts:
            ids = b"".join(np.frombuffer(w, dtype=np.uint8).astype("<u4").tobytes() for w in text.split())
            assert encoder([text, text]) == [ids, ids]
        assert len(encoder.numbers) <= 10
    assert encoder([]) == [] and calls.count(b"a") < calls.count(b"i") + 3
