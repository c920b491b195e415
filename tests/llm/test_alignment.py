"""Aligned tokens of two tokenizers, against plain loops over whole texts encoded by the libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopmetrics.llm import alignment


def tokenizer_files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def spans(ids, spelled):
    found, end = [], 0
    for i in ids:
        found.append((i, end, end := end + len(spelled[i])))
    return found


def plain_alignment(texts):
    a_definition, b_definition = tokenizer_files()
    a_model, b_model = Tokenizer.from_str(a_definition), sentencepiece.SentencePieceProcessor(model_proto=b_definition)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_vocabulary(a_model), alignment.piece_vocabulary(b_model)
    documents, holding = [], Counter()
    for text in texts:
        text = text or ""
        a = spans(a_model.encode(" " + text, add_special_tokens=False).ids, a_bytes)
        b = spans(b_model.encode(text), b_bytes)
        spelled = {b"".join(v[i] for i, _, _ in s) for v, s in ((a_bytes, a), (b_bytes, b))}
        if not text or spelled != {b" " + text.encode()}:
            a, b = [], []
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ";".join("|".join(",".join(str(i) for i, start, _ in side if before <= start < cut) for side in (a, b))
                          for before, cut in zip([0, *cuts], cuts))
        documents.append((len(a), len(b), len(cuts), links, groups))
        holding.update(set(links))
    most = defaultdict(int)
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    return [(n_a, n_b, n_groups, len(links), sum(holding[p] == most[p[0]] for p in links), sum(holding[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in documents]


ODD = [None, "", " ", "  ", "a", " a", "a ", "  a  b ", "x\n y", " \n\n  foo\tbar  ", "<|endoftext|> x <s> </s> <0x0A>", "a▁b c", "▁",
       "\x00 a\x00b", "ﬁ ｆｕｌｌ é x", "'s 't we'll 12 34abc  -- !?", "日本語 テキスト　 x", "\x1c a \x85 b\xa0 c", "ß" * 50, "é ́ a",
       "don't stop", "don't stop"]


@pytest.mark.parametrize("frequent", [1, 40, alignment.FREQUENT])
def test_alignment_matches_plain_loops(spark, frequent):
    rng = random.Random(8)
    words = ["the", "The", "tokenization", "ünïcode", "x1y2", "…", "don't", "3.14", "\n", "", "antidisestablishmentarianism"]
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(40)), " ".join(rng.choices(words, k=700))]
    docs = spark.createDataFrame([(i if i else None, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id int, text string, row string, pairs int").repartition(3)
    aligned = alignment.align_tokens(docs, *tokenizer_files(), frequent=frequent)
    found = {row[0] or 0: tuple(row[1:]) for row in aligned.collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_words_have_the_tokens_of_the_whole_text():
    encoder = alignment.PairEncoder(*tokenizer_files())
    text = "A long line of words,  with blanks \n and <|endoftext|> marks. " * 3000
    words, _ = encoder.words([text])
    assert encoder.a.take(words).ids.tolist() == encoder.a_model.encode(" " + text, add_special_tokens=False).ids
    assert encoder.b.take(words).ids.tolist() == encoder.b_model.encode(text)


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files()).count() == 0
