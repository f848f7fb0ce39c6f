"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark tasks.

Each task splits its texts into words and encodes every distinct word once.  A word's
token positions join the table of merges; the leftmost pair of the lowest rank is
contracted, and the query recurs until no pair is left to merge.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORDS_AT_ONCE = 20000
LONG_WORD = 256
KNOWN_WORDS = 150000

ENCODE = """
WITH RECURSIVE step(word, ids) AS (
    SELECT word, ids FROM words
    UNION ALL
    SELECT word, ids[:(best & 65535) - 1] || [(best >> 16)::INT] || ids[(best & 65535) + 2:]
    FROM (
        SELECT word, min((token::BIGINT << 16) | place) AS best
        FROM (
            SELECT word, unnest(range(1, len(ids))) AS place, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second
            FROM step
        ) JOIN merges ON pair = (first::BIGINT << 32) | second
        GROUP BY word
    ) JOIN step USING (word)
)
SELECT arg_min(ids, len(ids)) AS ids FROM step GROUP BY word ORDER BY word
"""

DECODE = """
SELECT string_agg(hex, '' ORDER BY place) AS hex
FROM (SELECT word, unnest(range(len(ids))) AS place, unnest(ids) AS token FROM words)
JOIN vocabulary USING (token)
GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Codec:
    """Encodes words to token ids and decodes ids to bytes, in a DuckDB of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "160MB"})
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        rows = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.merges = dict(rows)
        merges = pa.table([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 2, ["pair", "token"])
        vocabulary = pa.table([pa.array(list(ranks.values())), pa.array([t.hex() for t in ranks])], ["token", "hex"])
        self.db.execute("SET preserve_insertion_order = false")
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.sql(f"CREATE TABLE {name} AS FROM given")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word; a word that is a token itself is that token."""
        found = [[self.ranks[w]] if w in self.ranks else self.merge_long(w) if len(w) > LONG_WORD else None for w in words]
        open_ = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(open_), WORDS_AT_ONCE):
            some = open_[at : at + WORDS_AT_ONCE]
            ends = np.cumsum([0, *(len(words[i]) for i in some)]).astype(np.int32)
            ids = self.bytes[np.frombuffer(b"".join(words[i] for i in some), np.uint8)]
            for i, done in zip(some, self.run(ENCODE, pa.ListArray.from_arrays(ends, ids))["ids"].to_pylist()):
                found[i] = done
        return found

    def decode(self, ids: list[list[int]]) -> list[bytes]:
        """The bytes of each list of token ids, none of which is empty."""
        out: list[bytes] = []
        for at in range(0, len(ids), WORDS_AT_ONCE):
            some = pa.array(ids[at : at + WORDS_AT_ONCE], pa.list_(pa.int32()))
            out += map(bytes.fromhex, self.run(DECODE, some)["hex"].to_pylist())
        return out

    def run(self, query: str, ids: pa.Array) -> pa.Table:
        self.db.register("words", pa.table({"word": np.arange(len(ids), dtype=np.int32), "ids": ids}))
        return self.db.sql(query).to_arrow_table()

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges in the same order for a long run without a split.

        A recursive query would copy such a word once for each of its merges.
        """
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after = list(range(1, len(ids))) + [-1]
        before = list(range(-1, len(ids) - 1))
        pairs = ((self.merges.get(a << 32 | b), i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])))
        heap = [p for p in pairs if p[0] is not None]
        heapq.heapify(heap)
        while heap:
            token, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = token, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left] << 32 | ids[right]) in self.merges:
                    heapq.heappush(heap, (self.merges[ids[left] << 32 | ids[right]], left, ids[left], ids[right]))
        return [t for t in ids if t >= 0]


def round_trips(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode its ids.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, on request, ``ids``.
    Null texts count as empty and have no tokens.  Repeated rows stay.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, codec = regex.compile(PATTERN).findall, Codec(shared.value)
        known: dict[str, tuple] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [split(x.as_py() or "") for x in batch.column("text")]
                new = list({w for words in texts for w in words if w not in known})
                ids = codec.encode([w.encode() for w in new])
                for word, tokens, text in zip(new, ids, codec.decode(ids)):
                    known[word] = (",".join(map(str, tokens)), text, len(tokens))
                rows = []
                for words in texts:
                    found = [known[w] for w in words]
                    listed = ",".join([f[0] for f in found])
                    rows.append((sum([f[2] for f in found]), hashlib.sha256(listed.encode()).hexdigest(),
                                 hashlib.sha256(b"".join([f[1] for f in found])).hexdigest(),
                                 *([np.fromstring(listed, np.int32, sep=",")] if with_ids else [])))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)
                if len(known) > KNOWN_WORDS:
                    known.clear()  # words are encoded anew; this only bounds memory

    types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())][: 3 + with_ids]
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 4 + with_ids]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` with the ranks in ``tokenizers`` (default: TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return round_trips(read(spark, folder, "documents"), ranks)
