"""How the tokens of two tokenizers fit together, over a whole corpus.

Where a token of each ends at the same byte, the two are linked. The links are
kept as an inverted index: for each pair of ids and block of documents, a
compressed bitmap of the documents that link them, with further bitmaps for the
binary digits of how often they do beyond once. Blocks share no document, so the
bits of a pair's merged bitmaps are the sum of those of its blocks. Counted, they
give the pair's documents and links; then the same bitmaps carry the pair's score
back to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gyre.llm.common import documents, steps, stored
from gyre.llm.token_ids import tokenizer_text

#: Distinct words whose groups a worker keeps; words that it meets later are split again each time.
KEPT_WORDS = 600_000
#: Before a single space between two other characters, both tokenizers start anew.
BREAK = re.compile(r"(?<=\S)(?= \S)")
#: Most documents of a block, so that 16 bits tell them apart, and links after which a block ends.
BLOCK, BLOCK_LINKS = 1 << 16, 1 << 22
DOCUMENT = "id long, n_a long, n_b long, n_groups long, groups_sha256 string"
POSTING = "a int, b int, digit int, dense boolean, docs binary"

_aligners: dict[int, Aligner] = {}


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable characters of Latin-1 stand for themselves, and those from 256 on for all other bytes in turn.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}


class Aligner:
    """Splits texts with both tokenizers, each distinct word once.

    Neither joins a character with a single space behind it, so words can be
    split one by one.
    """

    def __init__(self, tokenizer: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        self.bytes_a = {i: bytes(map(alphabet.get, x)) for x, i in self.a.get_vocab(with_added_tokens=False).items() if alphabet.keys() >= set(x)}
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        #: By the word without the space before it. None: white space at an end, or no word.
        self.words: dict[str, tuple | None] = {}

    def groups(self, part: str, a: list[int], b: list[int]) -> tuple:
        """Of a part of a text: number of tokens of either kind, groups as text, and the linked ids as bytes."""
        x, y = [self.bytes_a.get(i, b"") for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(x) == b"".join(y) == part.encode():
            return 0, 0, None, b""
        found, links = [], array("Q")
        i = j = from_i = from_j = 0
        ahead = 0  # bytes of a's tokens so far without those of b's
        while i < len(a) or j < len(b):
            if ahead <= 0:
                ahead += len(x[i])
                i += 1
            else:
                ahead -= len(y[j])
                j += 1
            if not ahead:
                found.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                links.append(a[i - 1] << 32 | b[j - 1])
                from_i, from_j = i, j
        return len(a), len(b), ";".join(found), links.tobytes()

    def align(self, parts: list[str]) -> list[tuple]:
        """The groups of parts of texts that begin with a space each."""
        a = self.a.encode_batch_fast(parts, add_special_tokens=False)
        return [self.groups(part, x.ids, y) for part, x, y in zip(parts, a, self.b.encode([x[1:] for x in parts], num_threads=1))]

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        split = [text.split(" ") for text in texts]
        words = self.words
        new = [x for x in set().union(*split) - words.keys()]
        plain = [x for x in new if x and not x[0].isspace() and not x[-1].isspace()]
        words.update(dict.fromkeys(new))
        words.update(zip(plain, self.align([" " + x for x in plain])))
        for text, own in zip(texts, split):
            found = [words[x] for x in own]
            if None in found:
                found = self.align(BREAK.split(" " + text)) if text else []
            n_a, n_b, groups, links = zip(*found) if found else ((), (), (None,), ())
            yield (0, 0, None, b"") if None in groups else (sum(n_a), sum(n_b), ";".join(groups), b"".join(links))
        if len(words) > KEPT_WORDS:
            for word in new:
                del words[word]


def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    """The worker's aligner, kept between tasks."""
    key = hash((tokenizer, pieces))
    if key not in _aligners:
        _aligners[key] = Aligner(tokenizer, pieces)
    return _aligners[key]


def bitmaps(links: np.ndarray, doc: np.ndarray, n_docs: int) -> dict[str, pa.Array]:
    """Compressed bitmaps of the documents that hold each link.

    ``digit`` 0 marks all of them, digit k those whose further links have the
    k-th binary digit set. A bitmap is a list of 16-bit places or, where that is
    shorter, the bits themselves (``dense``).
    """
    order = np.lexsort((doc, links))
    links, doc = links[order], doc[order]
    first = np.flatnonzero(np.r_[True, (links[1:] != links[:-1]) | (doc[1:] != doc[:-1])][:len(links)])
    more = np.diff(np.r_[first, len(links)]) - 1
    link, place = links[first], doc[first]
    digits = [np.arange(len(first)), *(np.flatnonzero(more >> k & 1) for k in range(int(more.max(initial=0)).bit_length()))]
    pair, places, digit = np.concatenate([link[x] for x in digits]), np.concatenate([place[x] for x in digits]), np.repeat(np.arange(len(digits)), [len(x) for x in digits])
    starts = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (digit[1:] != digit[:-1])][:len(pair)])
    ends = np.r_[starts[1:], len(pair)]
    data = places.astype("<u2").tobytes()
    dense = (ends - starts) * 16 > n_docs
    docs = [data[2 * a:2 * b] for a, b in zip(starts.tolist(), ends.tolist())]
    for i in np.flatnonzero(dense):
        bits = np.zeros(n_docs, np.uint8)
        bits[places[starts[i]:ends[i]]] = 1
        docs[i] = np.packbits(bits).tobytes()
    pair = pair[starts]
    return {"a": pa.array((pair >> np.uint64(32)).astype(np.int32)), "b": pa.array((pair & np.uint64(0xFFFFFFFF)).astype(np.int32)),
            "digit": pa.array(digit[starts].astype(np.int32)), "dense": pa.array(dense), "docs": pa.array(docs, pa.binary())}


def _index(shared, schema: pa.Schema):
    """One row for each document, and one for each bitmap of a block."""
    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(x.name, pa.nulls(n, x.type)) for x in schema], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*shared.value)
        block, links, lengths = TaskContext.get().partitionId() << 32, [], []

        def postings() -> pa.RecordBatch:
            found = bitmaps(np.frombuffer(b"".join(links), np.uint64), np.repeat(np.arange(len(lengths)), lengths), len(lengths))
            return rows({"block": pa.array(np.full(len(found["a"]), block))} | found)

        for batch in steps(batches, "text"):
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                if lengths and (len(lengths) + len(part) > BLOCK or sum(lengths) > BLOCK_LINKS):
                    yield postings()
                    block, links, lengths = block + 1, [], []
                place = np.arange(len(lengths), len(lengths) + len(part))
                n_a, n_b, groups, found = zip(*align([x or "" for x in part.column("text").to_pylist()]))
                links += found
                lengths += [len(x) // 8 for x in found]
                digests = ["" if x is None else hashlib.sha256(x.encode()).hexdigest() for x in groups]
                yield rows({"block": pa.array(np.full(len(part), block)), "place": pa.array(place), "id": part.column("id"), "n_a": pa.array(n_a, pa.int64()),
                            "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(lengths[-len(part):], pa.int64()), "groups_sha256": pa.array(digests)})
        if lengths:
            yield postings()
    return index


def _return_scores(block: pa.Table) -> pa.Table:
    """Sums over each document's links, from the bitmaps of a block with their pairs' scores."""
    count_sum, n_best = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    times = 1 << np.maximum(block["digit"].to_numpy() - 1, 0)
    links, best = block["links"].to_numpy() * times, block["best"].to_numpy() * times
    dense = block["dense"].to_numpy()
    docs = block["docs"].to_pylist()
    for i in np.flatnonzero(dense):
        places = np.flatnonzero(np.unpackbits(np.frombuffer(docs[i], np.uint8)))
        count_sum[places] += links[i]
        n_best[places] += best[i]
    sparse = np.flatnonzero(~dense)
    places = np.frombuffer(b"".join(docs[i] for i in sparse), "<u2")
    lengths = np.array([len(docs[i]) // 2 for i in sparse], np.int64)
    np.add.at(count_sum, places, np.repeat(links[sparse], lengths))
    np.add.at(n_best, places, np.repeat(best[sparse], lengths))
    found = np.flatnonzero(count_sum)
    return pa.table({"block": pa.array(np.full(len(found), block["block"][0].as_py())), "place": pa.array(found), "n_best": pa.array(n_best[found]), "count_sum": pa.array(count_sum[found])})


def index(docs: DataFrame, tokenizer: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored inverted index: rows of documents have a ``place`` in their block, rows of bitmaps have none."""
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, pieces))
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = f"block long, place long, {DOCUMENT}, {POSTING}"
    schema = pa.schema([(name, kinds[kind]) for name, kind in re.findall(r"(\w+) (\w+)", columns)])
    return stored(own.mapInArrow(_index(shared, schema), columns), "alignment")


def pair_counts(found: DataFrame) -> DataFrame:
    """Of each linked pair of ids (a, b) in an index: ``documents``, ``links`` and whether it is the ``best`` pair of b."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    pairs = found.where("place is null").select("a", "b", "digit", bits.alias("bits")).groupBy("a", "b").agg(
        F.sum(F.when(F.col("digit") == 0, F.col("bits"))).alias("documents"), F.sum(F.expr("bits * shiftleft(1L, greatest(digit - 1, 0))")).alias("links"))
    pairs = stored(pairs, "pairs")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, tokenizer: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each document's tokens of two tokenizers fit together.

    ``tokenizer`` is the content of a byte-level tokenizer file and ``pieces``
    that of a sentencepiece model. Both split the text with a space before it;
    strings of special tokens are plain text. Bytes at which tokens of both end
    cut the tokens into groups, and link the two that end there.

    Returns for each row of ``docs``: id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is linked most often
    of all pairs with its second id), ``count_sum`` (sum over links of how often
    the corpus links their pair) and ``groups_sha256``, of the ids as
    ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that the tokens don't
    give back byte by byte, has no tokens: zeros and an empty text. Repeated rows count each
    time, rows may lack an id, and an empty table gives an empty result.
    """
    found = index(docs, tokenizer, pieces, id_col, text_col)
    scores = pair_counts(found).select("a", "b", "links", F.col("best").cast("long").alias("best"))
    postings = found.where("place is null").select("block", "a", "b", "digit", "dense", "docs").join(scores, ["a", "b"]).drop("a", "b")
    sums = postings.groupBy("block").applyInArrow(_return_scores, "block long, place long, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    return found.where("place is not null").join(sums, ["block", "place"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer over all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokens(documents(spark, root), tokenizer_text("byte_bpe_50k.json"), pieces)
