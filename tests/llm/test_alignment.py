"""Alignment of tokenizers against a plain walk over whole texts, made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from gyre.llm.alignment import align_tokens, byte_alphabet, index, pair_counts
from gyre.llm.token_ids import tokenizer_text

SCHEMA = "doc_id bigint, text string, a string, block int, links int"


def expected(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()
    rows, links, documents = [], Counter(), Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            rows.append((0, 0, [], ""))
            continue
        ends = [{sum(map(len, x[:i + 1])): i for i in range(len(x))} for x in spelled]
        groups, own, last = [], [], (-1, -1)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[last[0] + 1:i + 1])) + "|" + ",".join(map(str, b[last[1] + 1:j + 1])))
            own.append((a[i], b[j]))
            last = i, j
        links.update(own)
        documents.update(set(own))
        rows.append((len(a), len(b), own, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    return [(n_a, n_b, len(own), len(own), sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own), digest) for n_a, n_b, own, digest in rows], links, documents


def test_alignment(spark):
    rng = random.Random(5)
    words = ["the", "misspelld", "Élan", "漢字かな", "it's", "<|endoftext|>", "<s>", "x\ny", " odd", "a\x1cb", "naïve", "123,456", "🎉", "don't!", "\t", "", "#include<x>", "<0x41>"]
    texts = [None, "", " ", "  ", "\n", " a", "a ", "one▁two", "\x00 zero", "a  b   c", "the " * 700, "é ①ﬁ"]
    texts += [" ".join(rng.choice(words[:5] if rng.random() < .7 else words) for _ in range(rng.randrange(80))) for _ in range(150)]
    texts += texts[20:40]
    docs = spark.createDataFrame([(i, x, "other", 1, 2) for i, x in enumerate(texts)], SCHEMA).repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = tokenizer_text("byte_bpe_50k.json", folder), file.read()
    want, links, documents = expected(texts)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *model).collect()}
    assert got == dict(enumerate(want))
    pairs = {(r.a, r.b): (r.links, r.documents) for r in pair_counts(index(docs, *model)).collect()}
    assert pairs == {x: (n, documents[x]) for x, n in links.items()}
    assert align_tokens(docs.limit(0), *model).count() == 0
    assert align_tokens(spark.createDataFrame([(None, "a b", "x", 1, 2)] * 2, SCHEMA), *model).count() == 2
